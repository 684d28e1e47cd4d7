WITH variants AS (
    SELECT gid AS product_gid, (place - 1)::INTEGER AS variant_pos, edge ->> '$.node.id' AS variant_gid,
           edge ->> '$.node.sku' AS sku, CAST(edge ->> '$.node.price' AS DECIMAL(12, 2)) AS list_price
    FROM raw_products, unnest(json_extract(payload, '$.variants.edges[*]')) WITH ORDINALITY edges(edge, place)
)
SELECT variants.*, unit_cost, on_hand, (list_price - unit_cost)::DECIMAL(12, 2) AS list_margin,
       CASE WHEN sku <> '' THEN count(DISTINCT product_gid) OVER (PARTITION BY sku) END AS products_with_sku
FROM variants LEFT JOIN raw_erp_costs USING (sku)
