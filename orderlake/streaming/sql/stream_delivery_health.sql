-- uses: delivered_orders, all_records
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS delivery_count,
       count(*) FILTER (NOT authentic) AS unauthorized,
       count(*) FILTER (authentic AND coalesce(event_id, '') = '') AS without_event_id,
       count(*) FILTER (authentic AND arrival IS NULL) AS unparseable,
       count(*) FILTER (authentic AND updated_at < received_at - INTERVAL 300 SECONDS) AS delayed
FROM delivered_orders LEFT JOIN all_records ON origin = 'webhook' AND arrival = arrival_seq
GROUP BY hour_start
