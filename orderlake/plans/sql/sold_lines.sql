-- uses: stg_orders, stg_order_items, dim_product
SELECT line.*, customer_gid, CAST(processed_at AS DATE) AS order_day, strftime(processed_at, '%Y-%m') AS year_month,
       product_key, product.title AS product_title, vendor, product_type, unit_cost,
       quantity * unit_price AS revenue, quantity * unit_cost AS cost, revenue - cost AS margin
FROM stg_order_items line
JOIN stg_orders USING (order_gid)
LEFT JOIN dim_product product USING (product_gid)
LEFT JOIN raw_erp_costs USING (sku)
