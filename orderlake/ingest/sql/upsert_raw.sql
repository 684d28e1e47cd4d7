-- uses: page_records, stored_records, next_load
WITH written AS (
    SELECT entity, gid, record, fetched_at, next_load_id FROM page_records, next_load
    WHERE fault IS NULL
    QUALIFY precedence = max(precedence) OVER (PARTITION BY entity, gid)
)
SELECT entity, gid,
       CASE WHEN written.record IS NULL THEN 'kept' WHEN old.record IS NULL THEN 'inserted'
            ELSE 'replaced' END AS write_action,
       coalesce(next_load_id, load_id) AS load_id,
       coalesce(fetched_at, timezone('UTC', extracted_at)) AS extracted_at,
       timezone('UTC', (coalesce(written.record, old.record) ->> '$.updatedAt')::TIMESTAMPTZ) AS updated_at,
       coalesce(written.record, old.record) AS payload
FROM written FULL JOIN stored_records old USING (entity, gid)
