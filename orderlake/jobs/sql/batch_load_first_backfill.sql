-- uses: orders_after_job, failing_jobs
SELECT order_gid, date_key, customer_key, total_amount, len(lines) AS line_count, customer_order_seq, running_revenue
FROM orders_after_job ANTI JOIN failing_jobs USING (job)
WHERE job = 'backfill'
