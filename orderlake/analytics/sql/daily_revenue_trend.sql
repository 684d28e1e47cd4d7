-- uses: fact_orders
WITH calendar AS (
    SELECT unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY))::DATE AS date_key FROM fact_orders
), days AS (
    SELECT date_key, count(order_gid) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM calendar LEFT JOIN fact_orders USING (date_key)
    GROUP BY date_key
)
SELECT today.*,
       (sum(past.revenue) FILTER (today.date_key - past.date_key < 7))::DECIMAL(22, 2) AS revenue_7d,
       (sum(past.revenue) FILTER (today.date_key - past.date_key < 28))::DECIMAL(22, 2) AS revenue_28d,
       max(past.revenue) FILTER (today.date_key - past.date_key = 364) AS revenue_year_ago
FROM days today JOIN days past ON past.date_key <= today.date_key
GROUP BY ALL
