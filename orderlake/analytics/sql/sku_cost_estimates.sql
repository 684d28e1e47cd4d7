-- uses: stg_order_items
SELECT sku, count(unit_price) AS priced_lines,
       ((sum(unit_price) * 10000000)::BIGINT // nullif(priced_lines, 0) * 0.0000001)::DECIMAL(16, 6) AS avg_price,
       ((sum(unit_price) * 5500)::BIGINT // nullif(priced_lines, 0) * 0.0001)::DECIMAL(12, 2) AS unit_cost
FROM stg_order_items
WHERE sku IS NOT NULL
GROUP BY sku
