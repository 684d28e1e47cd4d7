-- uses: stg_customers, stg_orders
SELECT customer_gid, orders_count, count(order_gid) AS stored_orders, orders_count - stored_orders AS missing_orders
FROM stg_customers LEFT JOIN stg_orders USING (customer_gid)
GROUP BY customer_gid, orders_count
HAVING missing_orders <> 0
