-- uses: page_records, page_contents
SELECT extract_date, entity, count(record_pos) AS rows_extracted, count(fault) AS rows_rejected,
       count(DISTINCT gid) FILTER (fault IS NULL) AS rows_loaded,
       rows_extracted - rows_rejected - rows_loaded AS rows_superseded,
       max(updated_at) FILTER (fault IS NULL) AS high_watermark
FROM (SELECT DISTINCT CAST(fetched_at AS DATE) AS extract_date, entity FROM page_contents)
LEFT JOIN page_records USING (extract_date, entity)
GROUP BY extract_date, entity
