SELECT 'load' AS kind, 1 AS recency, load_id::TEXT AS item_id, status, NULL::TEXT AS topic,
       timezone('UTC', started_at) AS happened_at
FROM meta_load_audit
QUALIFY load_id = max(load_id) OVER ()
UNION ALL
SELECT 'event', (row_number() OVER (ORDER BY received_at DESC, event_id))::INTEGER AS recency, event_id, status, topic,
       timezone('UTC', received_at)
FROM meta_webhook_events
QUALIFY recency <= 3
