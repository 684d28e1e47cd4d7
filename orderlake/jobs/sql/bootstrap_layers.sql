-- uses: check_column_domains
SELECT table_name, count(*)::INTEGER AS column_count, 0::BIGINT AS rows_when_created,
       max(row_count) AS rows_after_rerun
FROM check_column_domains
GROUP BY table_name
