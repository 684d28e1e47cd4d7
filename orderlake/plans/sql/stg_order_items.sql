SELECT order_gid,
       line.id AS line_item_gid,
       line.title,
       CAST(line.quantity AS INTEGER) AS quantity,
       line.sku,
       line.product.id AS product_gid,
       CAST(line.originalUnitPriceSet.shopMoney.amount AS DECIMAL(12, 2)) AS unit_price
FROM (
    SELECT gid AS order_gid,
           from_json(unnest(json_extract(payload, '$.lineItems.edges[*]')) -> '$.node',
                     '{"id": "TEXT", "title": "TEXT", "quantity": "TEXT", "sku": "TEXT", "product": {"id": "TEXT"},
                       "originalUnitPriceSet": {"shopMoney": {"amount": "TEXT"}}}') AS line
    FROM raw_orders
)
