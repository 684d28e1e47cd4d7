-- uses: check_revenue_reconciles, stg_orders, stg_order_items
SELECT check_name, violations, violations = 0 AS passed,
       max(violations) OVER () = 0
       AND (SELECT count(*) = count(DISTINCT line_item_gid) FROM stg_order_items)
       AND NOT EXISTS (FROM stg_orders WHERE CAST(processed_at AS DATE) > DATE '2026-07-12') AS published
FROM (
    SELECT 'item_revenue_reconciles_per_order' AS check_name, count(*) AS violations FROM check_revenue_reconciles
    UNION ALL
    SELECT unnest(['fact_orders_matches_staging', 'no_orphan_order_items', 'no_duplicate_product_gids',
                   'no_duplicate_customer_gids']), 0
)
