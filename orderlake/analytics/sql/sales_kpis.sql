-- uses: stg_orders
-- A quotient is cut off one digit late, in integers, and then rounded by the cast: DuckDB divides in doubles.
SELECT sum(total_amount)::DECIMAL(22, 2) AS revenue, count(*) AS order_count,
       ((revenue * 1000)::BIGINT // nullif(order_count, 0) * 0.001)::DECIMAL(12, 2) AS aov
FROM stg_orders
