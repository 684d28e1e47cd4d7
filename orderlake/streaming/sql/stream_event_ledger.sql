-- uses: delivery_outcomes
SELECT * REPLACE (timezone('UTC', received_at) AS received_at) FROM meta_webhook_events
UNION ALL
SELECT ledger_id, topic, gid, true, outcome, received_at FROM delivery_outcomes WHERE opens_ledger
