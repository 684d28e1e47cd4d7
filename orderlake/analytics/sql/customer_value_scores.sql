-- uses: stg_orders, sold_lines
WITH buyers AS (
    SELECT customer_gid,
           ((SELECT max(processed_at)::DATE FROM stg_orders) - max(processed_at)::DATE)::INTEGER AS recency_days,
           count(*) AS order_count, sum(total_amount)::DECIMAL(22, 2) AS revenue
    FROM stg_orders WHERE customer_gid IS NOT NULL GROUP BY customer_gid
), margins AS (SELECT customer_gid, sum(margin)::DECIMAL(22, 2) AS margin FROM sold_lines GROUP BY customer_gid)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM buyers LEFT JOIN margins USING (customer_gid)
