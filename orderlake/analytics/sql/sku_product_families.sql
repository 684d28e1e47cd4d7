-- uses: variant_catalog, sold_lines
WITH RECURSIVE carried AS (
    SELECT product_gid, sku FROM variant_catalog WHERE sku <> ''
    UNION
    SELECT product_gid, sku FROM sold_lines WHERE sku <> '' AND product_key IS NOT NULL
), reaches(product_gid, relative_gid) AS (
    SELECT gid, gid FROM raw_products
    UNION
    SELECT reaches.product_gid, there.product_gid
    FROM reaches JOIN carried here ON here.product_gid = relative_gid JOIN carried there USING (sku)
)
SELECT reaches.product_gid, min(relative_gid) AS family_gid, count(DISTINCT relative_gid) AS family_size,
       count(DISTINCT sku) AS family_skus
FROM reaches LEFT JOIN carried ON carried.product_gid = relative_gid
GROUP BY reaches.product_gid
