-- uses: sku_cost_estimates
SELECT sku, coalesce(estimate.unit_cost, master.unit_cost) AS unit_cost, coalesce(on_hand, 0) AS on_hand,
       if(estimate.sku IS NULL, updated_at, TIMESTAMP '2026-06-12') AS updated_at,
       CASE WHEN estimate.sku IS NULL THEN 'kept' WHEN master.sku IS NULL THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM erp_product_costs master FULL JOIN (FROM sku_cost_estimates WHERE priced_lines > 0) estimate USING (sku)
