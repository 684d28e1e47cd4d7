-- uses: stg_orders, stg_order_items, dim_date
WITH links(relation_name, pointer, found) AS (
    SELECT 'order_date', processed_at::DATE::TEXT, processed_at::DATE IN (SELECT date_key FROM dim_date) FROM stg_orders
    UNION ALL SELECT 'order_customer', customer_gid, customer_gid IN (SELECT gid FROM raw_customers) FROM stg_orders
    UNION ALL SELECT 'item_order', order_gid, order_gid IN (SELECT gid FROM raw_orders) FROM stg_order_items
    UNION ALL SELECT 'item_product', product_gid, product_gid IN (SELECT gid FROM raw_products) FROM stg_order_items
    UNION ALL SELECT 'item_cost', sku, sku IN (SELECT sku FROM raw_erp_costs) FROM stg_order_items
)
SELECT relation_name, count(links.relation_name) AS rows_checked, rows_checked - count(pointer) AS null_refs,
       count(pointer) FILTER (NOT found) AS unmatched_rows, count(DISTINCT pointer) FILTER (NOT found) AS unmatched_keys
FROM (VALUES ('order_date'), ('order_customer'), ('item_order'), ('item_product'), ('item_cost')) names(relation_name)
LEFT JOIN links USING (relation_name)
GROUP BY relation_name
