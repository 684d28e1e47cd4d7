-- uses: page_records, pending_costs
SELECT entity,
       row_number() OVER (PARTITION BY entity ORDER BY updated_at NULLS LAST, source_key NULLS LAST) AS change_no,
       source_key, updated_at
FROM (
    SELECT entity, gid AS source_key, updated_at FROM page_records WHERE is_due
    UNION ALL
    SELECT 'erp_costs', sku, updated_at FROM pending_costs
)
