-- uses: stored_records
WITH written AS (
    SELECT entity, load_id, true AS is_raw, loaded_at,
           timezone('UTC', (record ->> '$.updatedAt')::TIMESTAMPTZ) AS updated_at
    FROM stored_records
    UNION ALL
    SELECT entity, load_id, false, NULL, NULL FROM raw_rejects
), gate AS (
    SELECT max(finished_at) AS passed_at FROM meta_load_audit WHERE status = 'SUCCESS'
)
SELECT entity, load_id, CASE WHEN load_id = 0 THEN 'WEBHOOK' ELSE status END AS load_status,
       count(*) FILTER (is_raw) AS raw_rows, count(*) FILTER (NOT is_raw) AS reject_rows,
       count(*) FILTER (is_raw AND (passed_at IS NULL OR loaded_at > passed_at)) AS ungated_rows,
       min(updated_at) AS oldest_updated_at, max(updated_at) AS newest_updated_at
FROM written LEFT JOIN meta_load_audit USING (load_id), gate
GROUP BY ALL
