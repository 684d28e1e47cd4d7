-- uses: record_blockers, delivery_outcomes
-- The raw layer as each job leaves it. Pages are written after deliveries, and both after what was stored.
SELECT job, record_blockers.*
FROM (
    VALUES ('incremental', ['stored', 'batch'], true),
           ('full', ['stored', 'batch'], false),
           ('backfill', ['batch'], false),
           ('stream', ['stored', 'webhook'], false),
           ('all feeds', ['stored', 'webhook', 'batch'], true)
) jobs(job, writers, uses_bookmarks)
JOIN record_blockers ON list_contains(writers, origin)
LEFT JOIN meta_watermarks USING (entity)
WHERE (origin <> 'batch' OR NOT uses_bookmarks OR coalesce(updated_at >= timezone('UTC', last_updated_at), true))
  AND (origin <> 'webhook' OR arrival IN (SELECT arrival_seq FROM delivery_outcomes WHERE outcome = 'processed'))
QUALIFY row_number() OVER (PARTITION BY job, entity, gid
                           ORDER BY list_position(writers, origin) DESC, precedence DESC) = 1
