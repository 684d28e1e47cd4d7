-- uses: stg_customers
SELECT row_number() OVER (ORDER BY customer_gid) AS customer_key, * EXCLUDE (updated_at)
FROM stg_customers
