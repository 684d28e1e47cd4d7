-- uses: pending_costs
SELECT *, coalesce((SELECT max(updated_at) FROM pending_costs),
                   (SELECT timezone('UTC', last_updated_at) FROM meta_watermarks WHERE entity = 'erp_costs')
          ) AS bookmark
FROM (
    SELECT sku, unit_cost, on_hand, updated_at AS erp_updated_at, true AS synced FROM pending_costs
    UNION ALL
    SELECT sku, unit_cost, on_hand, timezone('UTC', erp_updated_at), false
    FROM raw_erp_costs ANTI JOIN pending_costs USING (sku)
)
