-- uses: page_records, raw_after_job, failing_jobs, next_load
SELECT entity, (FROM next_load) AS load_id,
       if('incremental' IN (FROM failing_jobs), 'FAILED', 'SUCCESS') AS status,
       count(record_pos) AS rows_extracted, count(DISTINCT gid) FILTER (fault IS NULL) AS rows_loaded,
       count(fault) AS rows_rejected,
       (SELECT count(*) FROM raw_after_job raw WHERE job = 'incremental' AND raw.entity = entities.entity) AS raw_rows,
       coalesce(max(updated_at) FILTER (fault IS NULL AND 'incremental' NOT IN (FROM failing_jobs)),
                timezone('UTC', max(last_updated_at))) AS bookmark
FROM (VALUES ('orders'), ('products'), ('customers')) entities(entity)
LEFT JOIN (FROM page_records WHERE is_due) USING (entity)
LEFT JOIN meta_watermarks USING (entity)
GROUP BY entity
