SELECT strftime(timezone('UTC', started_at), '%Y-%m') AS year_month, count(*) AS load_count,
       count(*) FILTER (status = 'SUCCESS') AS succeeded, count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'RUNNING') AS unfinished,
       sum(rows_extracted)::BIGINT AS rows_extracted, sum(rows_loaded)::BIGINT AS rows_loaded,
       sum(rows_rejected)::BIGINT AS rows_rejected,
       sum(rows_rejected) / nullif(sum(rows_extracted), 0) AS reject_rate,
       avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS mean_seconds
FROM meta_load_audit
GROUP BY year_month
