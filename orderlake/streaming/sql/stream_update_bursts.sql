-- uses: delivered_orders
WITH sightings AS (
    SELECT record ->> '$.id' AS order_gid, received_at,
           received_at > lag(received_at) OVER (PARTITION BY order_gid ORDER BY received_at) + INTERVAL 10 MINUTES
               AS after_pause
    FROM delivered_orders
    WHERE authentic AND order_gid IS NOT NULL
)
SELECT order_gid, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS delivery_count
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY order_gid ORDER BY received_at) AS burst FROM sightings
)
GROUP BY order_gid, burst
HAVING count(*) >= 3
