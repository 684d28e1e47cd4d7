-- uses: sold_lines, erp_cost_sync
SELECT line_item_gid, order_gid, sku, product_key, revenue::DECIMAL(12, 2) AS line_revenue, synced.unit_cost,
       (quantity * synced.unit_cost)::DECIMAL(12, 2) AS line_cost, (revenue - line_cost)::DECIMAL(12, 2) AS line_margin
FROM sold_lines LEFT JOIN erp_cost_sync synced USING (sku)
