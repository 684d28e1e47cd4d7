-- uses: page_records
SELECT entity, gid, page_id, record_pos, updated_at,
       count(*) OVER same_id AS occurrences, max(updated_at) OVER same_id AS newest_updated_at
FROM page_records
WHERE fault IS NULL
WINDOW same_id AS (PARTITION BY entity, gid)
QUALIFY precedence = max(precedence) OVER same_id
