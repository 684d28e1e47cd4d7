-- uses: page_records
WITH objects AS (
    SELECT entity, fetched_at, record, count(*) OVER (PARTITION BY entity) AS records
    FROM page_records WHERE json_type(record) = 'OBJECT'
), fields AS (
    SELECT entity, fetched_at, records,
           unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind
    FROM objects
)
SELECT entity, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS record_count, count(*) / max(records) AS share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields
GROUP BY ALL
