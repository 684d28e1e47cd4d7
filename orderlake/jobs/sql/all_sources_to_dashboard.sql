-- uses: orders_after_job, failing_jobs, erp_cost_sync
WITH published AS (FROM orders_after_job ANTI JOIN failing_jobs USING (job) WHERE job = 'all feeds'),
     margins AS (
         SELECT order_gid, sum(line.quantity::INTEGER * (line.price::DECIMAL(12, 2) - unit_cost)) AS margin
         FROM (SELECT order_gid, unnest(lines) AS line FROM published) JOIN erp_cost_sync ON sku = line.sku
         GROUP BY order_gid
     )
SELECT strftime(date_key, '%Y-%m') AS year_month, count(*) AS order_count,
       sum(total_amount)::DECIMAL(22, 2) AS revenue, count(*) FILTER (origin = 'webhook') AS webhook_orders,
       sum(line_revenue)::DECIMAL(22, 2) AS line_revenue, sum(margin)::DECIMAL(22, 2) AS margin
FROM published LEFT JOIN margins USING (order_gid)
GROUP BY year_month
