SELECT gid AS customer_gid, doc.displayName AS display_name, CAST(doc.numberOfOrders AS INTEGER) AS orders_count,
       timezone('UTC', doc.createdAt) AS created_at, timezone('UTC', doc.updatedAt) AS updated_at
FROM (
    SELECT gid, from_json(payload, '{"displayName": "TEXT", "numberOfOrders": "TEXT",
                                     "createdAt": "TIMESTAMPTZ", "updatedAt": "TIMESTAMPTZ"}') AS doc
    FROM raw_customers
)
