-- uses: all_records
SELECT all_records.*, arrival AS page_id, written_at AS fetched_at, CAST(written_at AS DATE) AS extract_date,
       coalesce(updated_at >= timezone('UTC', last_updated_at), true) AS is_due
FROM all_records LEFT JOIN meta_watermarks USING (entity)
WHERE origin = 'batch'
