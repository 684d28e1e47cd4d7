-- uses: fact_orders
SELECT date_key, last(running_revenue ORDER BY processed_at, order_gid) AS running_revenue
FROM fact_orders
GROUP BY date_key
