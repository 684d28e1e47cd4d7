WITH filled AS (
    SELECT 'raw_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_orders
    UNION ALL BY NAME
    SELECT 'raw_products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_products
    UNION ALL BY NAME
    SELECT 'raw_customers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw_erp_costs' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_erp_costs
    UNION ALL BY NAME
    SELECT 'raw_rejects' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_rejects
    UNION ALL BY NAME
    SELECT 'meta_webhook_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM meta_webhook_events
    UNION ALL BY NAME
    SELECT 'meta_load_audit' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM meta_load_audit
    UNION ALL BY NAME
    SELECT 'meta_watermarks' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM meta_watermarks
), bad(table_name, column_name, bad_values) AS (
    SELECT 'meta_load_audit', 'status', count(*) FROM meta_load_audit
    WHERE status NOT IN ('RUNNING', 'SUCCESS', 'FAILED')
    UNION ALL
    SELECT 'meta_webhook_events', 'status', count(*) FROM meta_webhook_events
    WHERE status NOT IN ('received', 'processed', 'rejected')
)
SELECT table_name, column_name,
       column_name NOT IN ('unit_cost', 'on_hand', 'erp_updated_at', 'topic', 'hmac_valid', 'finished_at', 'error_text')
           AND (table_name, column_name) <> ('meta_webhook_events', 'gid') AS is_required,
       row_count, row_count - present AS null_count,
       coalesce(bad_values, 0) AS bad_value_count,
       bad_value_count + if(is_required, null_count, 0) AS violations
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present)
LEFT JOIN bad USING (table_name, column_name)
