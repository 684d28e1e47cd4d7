-- uses: sold_lines
SELECT product_key, product_title AS title, count(*) AS sku_count, sum(on_hand)::BIGINT AS on_hand
FROM raw_erp_costs
LEFT JOIN (SELECT DISTINCT sku, product_key, product_title FROM sold_lines WHERE product_key IS NOT NULL) USING (sku)
GROUP BY product_key, product_title
