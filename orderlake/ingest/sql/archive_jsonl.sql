-- uses: page_records, page_contents, next_load
WITH loads AS (
    SELECT extract_date, next_load_id - 1 + row_number() OVER (ORDER BY extract_date) AS load_id
    FROM (SELECT DISTINCT CAST(fetched_at AS DATE) AS extract_date FROM page_contents), next_load
)
SELECT entity, extract_date AS load_date, gid, load_id, updated_at,
       len(json_keys(record))::INTEGER AS field_count, record AS payload
FROM page_records JOIN loads USING (extract_date)
WHERE fault IS NULL
QUALIFY precedence = max(precedence) OVER (PARTITION BY extract_date, entity, gid)
