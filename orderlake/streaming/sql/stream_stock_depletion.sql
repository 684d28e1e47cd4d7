-- uses: current_orders
SELECT sku, on_hand, count(DISTINCT gid) AS order_count,
       coalesce(sum(try_cast(regexp_extract(line.quantity, '^-?\d+$') AS INTEGER)), 0)::BIGINT AS units_ordered,
       on_hand - units_ordered AS units_left
FROM (SELECT gid, processed_at, unnest(lines) AS line FROM current_orders WHERE origin = 'webhook')
JOIN raw_erp_costs ON sku = line.sku
WHERE erp_updated_at IS NULL OR processed_at > timezone('UTC', erp_updated_at)
GROUP BY sku, on_hand
