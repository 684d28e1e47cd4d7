SELECT gid AS product_gid, doc.title, doc.status, doc.vendor, doc.productType AS product_type,
       timezone('UTC', doc.createdAt) AS created_at, timezone('UTC', doc.updatedAt) AS updated_at
FROM (
    SELECT gid, from_json(payload, '{"title": "TEXT", "status": "TEXT", "vendor": "TEXT", "productType": "TEXT",
                                     "createdAt": "TIMESTAMPTZ", "updatedAt": "TIMESTAMPTZ"}') AS doc
    FROM raw_products
)
