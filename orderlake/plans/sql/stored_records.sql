SELECT 'orders' AS entity, gid, payload::JSON AS record, load_id, extracted_at, loaded_at FROM raw_orders
UNION ALL
SELECT 'products', gid, payload::JSON, load_id, extracted_at, loaded_at FROM raw_products
UNION ALL
SELECT 'customers', gid, payload::JSON, load_id, extracted_at, loaded_at FROM raw_customers
