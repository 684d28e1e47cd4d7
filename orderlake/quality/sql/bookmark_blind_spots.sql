-- uses: page_records
SELECT entity, gid, max(offered.updated_at) AS updated_at, max(kept.updated_at) AS stored_updated_at
FROM page_records offered LEFT JOIN (FROM all_records WHERE origin = 'stored') kept USING (entity, gid)
WHERE offered.fault IS NULL
GROUP BY entity, gid
HAVING NOT bool_or(is_due) AND (max(offered.updated_at) <= stored_updated_at) IS NOT TRUE
