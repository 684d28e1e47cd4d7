-- uses: delivered_orders, all_records
SELECT arrival_seq, received_at, event_id, topic, body, gid, delivery.record,
       coalesce(nullif(event_id, ''), 'unknown') AS ledger_id,
       authentic AND recorded_id IS NULL
                 AND arrival_seq = min(arrival_seq) OVER (PARTITION BY authentic, ledger_id) AS opens_ledger,
       CASE WHEN delivery.record IS NULL THEN 'parse' ELSE fault END AS problem,
       CASE WHEN NOT authentic THEN 'unauthorized'
            WHEN event_id <> '' AND NOT opens_ledger THEN 'duplicate'
            WHEN problem IS NOT NULL THEN 'rejected'
            ELSE 'processed' END AS outcome
FROM delivered_orders delivery
LEFT JOIN all_records ON origin = 'webhook' AND arrival = arrival_seq
LEFT JOIN (SELECT event_id AS recorded_id FROM meta_webhook_events)
       ON recorded_id = coalesce(nullif(event_id, ''), 'unknown')
