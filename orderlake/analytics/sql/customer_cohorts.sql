-- uses: fact_orders
SELECT strftime(first_day, '%Y-%m') AS cohort_month,
       ((year(date_key) - year(first_day)) * 12 + month(date_key) - month(first_day))::INTEGER AS month_offset,
       count(DISTINCT customer_key) AS customers, sum(total_amount)::DECIMAL(22, 2) AS revenue,
       customers / max(customers) OVER (PARTITION BY cohort_month) AS retention
FROM (SELECT *, min(date_key) OVER (PARTITION BY customer_key) AS first_day FROM fact_orders)
WHERE customer_key IS NOT NULL
GROUP BY cohort_month, month_offset
