-- uses: fact_orders, raw_after_job, orders_after_job
SELECT order_gid, if(old.order_gid IS NULL, 'inserted', 'updated') AS change_kind, old.total_amount AS old_total,
       new.total_amount AS new_total, old.customer_order_seq AS old_seq, new.customer_order_seq AS new_seq
FROM orders_after_job new
JOIN raw_after_job raw ON raw.job = new.job AND entity = 'orders' AND gid = new.order_gid
LEFT JOIN fact_orders old USING (order_gid)
LEFT JOIN stg_orders staged USING (order_gid)
WHERE new.job = 'incremental'
  AND (old.processed_at, staged.customer_gid, old_total, old_seq)
      IS DISTINCT FROM (raw.processed_at, raw.customer_gid, new_total, new_seq)
