-- uses: raw_after_job
SELECT job FROM raw_after_job WHERE fails_load
UNION
SELECT job FROM (SELECT job, unnest(line_ids) AS line_id FROM raw_after_job) GROUP BY job, line_id HAVING count(*) > 1
