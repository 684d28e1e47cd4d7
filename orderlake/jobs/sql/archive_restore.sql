-- uses: archive_jsonl
SELECT entity, gid, max(load_id) AS load_id, arg_max(updated_at, load_id) AS updated_at
FROM archive_jsonl
GROUP BY entity, gid
