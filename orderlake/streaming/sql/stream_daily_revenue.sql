-- uses: current_orders
SELECT CAST(processed_at AS DATE) AS date_key, record ->> '$.currencyCode' AS currency, count(*) AS order_count,
       sum(total_amount)::DECIMAL(22, 2) AS revenue
FROM current_orders
GROUP BY ALL
