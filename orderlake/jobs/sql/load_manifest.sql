-- uses: load_counts, archive_jsonl, next_load
WITH loads AS (
    SELECT extract_date, next_load_id - 1 + row_number() OVER (ORDER BY extract_date) AS load_id
    FROM (SELECT DISTINCT extract_date FROM load_counts), next_load
), survivors AS (
    SELECT entity, load_id, count(*) AS rows_current
    FROM (SELECT entity, max(load_id) AS load_id FROM archive_jsonl GROUP BY entity, gid) GROUP BY ALL
)
SELECT load_id, entity, extract_date AS load_date, coalesce(rows_extracted, 0) AS rows_extracted,
       coalesce(rows_rejected, 0) AS rows_rejected, coalesce(rows_loaded, 0) AS rows_loaded,
       coalesce(rows_loaded, 0) AS archived_lines, coalesce(rows_current, 0) AS rows_current
FROM (SELECT *, unnest(['products', 'customers', 'orders']) AS entity FROM loads)
LEFT JOIN load_counts USING (extract_date, entity) LEFT JOIN survivors USING (entity, load_id)
