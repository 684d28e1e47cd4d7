-- uses: order_sightings
WITH accepted AS (FROM order_sightings JOIN webhook_deliveries ON origin = 'webhook' AND arrival = arrival_seq)
SELECT made.arrival AS create_seq, edit.arrival AS update_seq, gid AS order_gid,
       (epoch_us(edit.updated_at) - epoch_us(made.updated_at)) // 1000000 AS delay_seconds,
       (edit.total_amount - made.total_amount)::DECIMAL(22, 2) AS total_change
FROM accepted made JOIN accepted edit USING (gid)
WHERE made.topic = 'orders/create' AND edit.topic = 'orders/updated'
  AND edit.updated_at BETWEEN made.updated_at AND made.updated_at + INTERVAL 24 HOURS
