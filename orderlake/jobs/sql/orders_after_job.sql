-- uses: raw_after_job
WITH keys AS (
    SELECT job, gid AS customer_gid, row_number() OVER (PARTITION BY job ORDER BY gid) AS customer_key
    FROM raw_after_job WHERE entity = 'customers'
)
SELECT job, gid AS order_gid, CAST(processed_at AS DATE) AS date_key, customer_key, total_amount, lines, origin,
       CAST(line_revenue AS DECIMAL(22, 2)) AS line_revenue,
       count(*) OVER (PARTITION BY job, customer_gid ORDER BY processed_at, gid) AS customer_order_seq,
       CAST(sum(total_amount) OVER (PARTITION BY job ORDER BY processed_at, gid) AS DECIMAL(22, 2)) AS running_revenue
FROM raw_after_job LEFT JOIN keys USING (job, customer_gid)
WHERE entity = 'orders'
