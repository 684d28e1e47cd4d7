-- uses: sold_lines
SELECT line_item_gid, order_gid, product_key, title, sku, quantity, unit_price,
       CAST(revenue AS DECIMAL(12, 2)) AS line_revenue, unit_cost,
       CAST(cost AS DECIMAL(12, 2)) AS line_cost, CAST(margin AS DECIMAL(12, 2)) AS line_margin
FROM sold_lines
