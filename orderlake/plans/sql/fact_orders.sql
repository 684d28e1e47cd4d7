-- uses: stg_orders, dim_customer
SELECT order_gid, order_name, processed_at, CAST(processed_at AS DATE) AS date_key, customer_key, currency,
       subtotal_amount, total_amount,
       count(*) OVER of_customer_so_far AS customer_order_seq,
       CAST(sum(total_amount) OVER so_far AS DECIMAL(22, 2)) AS running_revenue
FROM stg_orders LEFT JOIN dim_customer USING (customer_gid)
WINDOW so_far AS (ORDER BY processed_at, order_gid),
       of_customer_so_far AS (PARTITION BY customer_gid ORDER BY processed_at, order_gid)
