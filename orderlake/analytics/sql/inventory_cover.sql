-- uses: sold_lines
SELECT sku, on_hand, (on_hand * stock.unit_cost)::DECIMAL(22, 2) AS stock_value,
       coalesce(sum(quantity) FILTER (order_day > (SELECT max(processed_at)::DATE - 28 FROM stg_orders)), 0)::BIGINT
           AS units_28d,
       max(order_day) AS last_sold_on,
       CASE WHEN on_hand IS NOT NULL AND units_28d > 0 THEN 28 * greatest(on_hand, 0)::BIGINT / units_28d END
           AS days_of_cover
FROM raw_erp_costs stock LEFT JOIN sold_lines USING (sku)
GROUP BY sku, on_hand, stock.unit_cost
