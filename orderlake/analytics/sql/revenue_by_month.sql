-- uses: stg_orders
SELECT strftime(processed_at, '%Y-%m') AS year_month, sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM stg_orders
GROUP BY year_month
