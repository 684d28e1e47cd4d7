-- uses: pending_costs
SELECT sku, CASE WHEN kept.sku IS NULL THEN 'missing' WHEN erp.sku IS NULL THEN 'deleted' ELSE 'stale' END AS drift,
       erp.unit_cost AS erp_unit_cost, erp.on_hand AS erp_on_hand,
       kept.unit_cost AS stored_unit_cost, kept.on_hand AS stored_on_hand
FROM erp_product_costs erp FULL JOIN raw_erp_costs kept USING (sku)
WHERE sku NOT IN (SELECT sku FROM pending_costs)
  AND (erp.unit_cost = kept.unit_cost AND erp.on_hand = kept.on_hand) IS NOT TRUE
