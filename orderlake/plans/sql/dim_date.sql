-- uses: stg_orders
WITH bounds AS (SELECT coalesce(min(processed_at)::DATE, DATE '2026-06-12') - 7 AS first_day FROM stg_orders),
     days AS (SELECT first_day + unnest(range(DATE '2026-07-12' - first_day + 1))::INTEGER AS date_key FROM bounds)
SELECT date_key, year(date_key)::INTEGER AS "year", month(date_key)::INTEGER AS "month",
       strftime(date_key, '%Y-%m') AS year_month, isodow(date_key)::INTEGER AS day_of_week,
       strftime(date_key, '%a') AS day_name
FROM days
