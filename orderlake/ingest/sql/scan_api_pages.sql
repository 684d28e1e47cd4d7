-- uses: page_records
SELECT page_id, record_pos, entity, row_number() OVER (PARTITION BY entity ORDER BY precedence) AS arrival_no,
       gid, updated_at, record AS payload
FROM page_records
