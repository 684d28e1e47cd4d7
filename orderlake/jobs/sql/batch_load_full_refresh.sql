-- uses: page_records, stored_records, raw_after_job, failing_jobs
WITH writes AS (
    SELECT entity, count(*) FILTER (old.gid IS NULL) AS inserted,
           count(old.gid) FILTER (origin = 'batch') AS replaced, count(*) FILTER (origin = 'stored') AS kept
    FROM raw_after_job LEFT JOIN stored_records old USING (entity, gid)
    WHERE job = 'full'
    GROUP BY entity
)
SELECT entity, if('full' IN (FROM failing_jobs), 'FAILED', 'SUCCESS') AS status,
       count(record_pos) AS rows_extracted, count(fault) AS rows_rejected,
       coalesce(max(inserted), 0) AS rows_inserted, coalesce(max(replaced), 0) AS rows_replaced,
       coalesce(max(kept), 0) AS rows_kept,
       coalesce(max(updated_at) FILTER (fault IS NULL AND 'full' NOT IN (FROM failing_jobs)),
                timezone('UTC', max(last_updated_at))) AS bookmark
FROM (VALUES ('orders'), ('products'), ('customers')) entities(entity)
LEFT JOIN page_records USING (entity)
LEFT JOIN writes USING (entity)
LEFT JOIN meta_watermarks USING (entity)
GROUP BY entity
