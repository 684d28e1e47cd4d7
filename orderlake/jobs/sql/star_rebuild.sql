-- uses: fact_orders, fact_order_items, dim_date
SELECT table_name, row_count, CAST(control_total AS DECIMAL(22, 2)) AS control_total
FROM (
    SELECT 'stg_orders', count(*), sum(subtotal_amount) FROM stg_orders
    UNION ALL SELECT 'stg_order_items', count(*), sum(unit_price) FROM stg_order_items
    UNION ALL SELECT 'stg_products', count(*), NULL FROM stg_products
    UNION ALL SELECT 'stg_customers', count(*), NULL FROM stg_customers
    UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
    UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
    UNION ALL SELECT 'dim_inventory', count(*), sum(unit_cost) FROM raw_erp_costs
    UNION ALL SELECT 'fact_orders', count(*), sum(total_amount) FROM fact_orders
    UNION ALL SELECT 'fact_order_items', count(*), sum(line_margin) FROM fact_order_items
) figures(table_name, row_count, control_total)
