-- uses: stored_records
WITH rejects AS (
    SELECT entity, if(load_id = 0, 'webhook', 'batch') AS origin, split_part(reason, ':', 1) AS fault, rejected_at,
           CASE WHEN json_type(payload, '$.id') = 'VARCHAR' THEN payload ->> '$.id' END AS gid,
           max(rejected_at) OVER (PARTITION BY entity, origin, fault, gid) AS last_of_id
    FROM raw_rejects
)
SELECT entity, origin, fault, count(*) AS reject_count, count(*) - count(gid) AS without_id,
       count(DISTINCT gid) AS distinct_ids, count(DISTINCT gid) FILTER (loaded_at > last_of_id) AS recovered_ids,
       timezone('UTC', min(rejected_at)) AS first_rejected_at, timezone('UTC', max(rejected_at)) AS last_rejected_at
FROM rejects LEFT JOIN stored_records USING (entity, gid)
GROUP BY entity, origin, fault
