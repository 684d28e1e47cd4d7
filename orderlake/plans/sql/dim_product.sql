-- uses: stg_products
SELECT row_number() OVER (ORDER BY product_gid) AS product_key, * EXCLUDE (status, created_at, updated_at), status
FROM stg_products
