-- uses: page_records
SELECT page_id, record_pos, entity, fault IS NULL AS is_valid, fault FROM page_records
