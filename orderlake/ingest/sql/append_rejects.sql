-- uses: page_records, next_load
SELECT entity, load_id, timezone('UTC', rejected_at) AS rejected_at, split_part(reason, ':', 1) AS fault,
       CASE WHEN json_type(payload, '$.id') = 'VARCHAR' THEN payload ->> '$.id' END AS gid, payload
FROM raw_rejects
UNION ALL
SELECT entity, next_load_id, fetched_at, fault, gid, record FROM page_records, next_load WHERE fault IS NOT NULL
