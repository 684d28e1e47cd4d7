-- uses: record_blockers
SELECT arrival AS page_id, record_pos, defect.key AS problem, gid AS order_gid, defect.value AS occurrences
FROM record_blockers, unnest(map_entries(defects)) entries(defect)
WHERE origin = 'batch' AND entity = 'orders' AND defect.value > 0
