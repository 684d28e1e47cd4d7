-- uses: fact_orders
SELECT customer_order_seq, if(customer_order_seq = 1, 'new', 'repeat') AS segment, count(*) AS order_count,
       count(customer_gid) AS identified_order_count
FROM fact_orders JOIN stg_orders USING (order_gid)
GROUP BY customer_order_seq
