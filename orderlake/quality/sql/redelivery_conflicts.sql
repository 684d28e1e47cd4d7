-- uses: delivered_orders
SELECT event_id, min(arrival_seq) AS first_seq, count(*) AS delivery_count, count(DISTINCT body) AS body_count,
       count(*) FILTER (body <> first_body) AS differing_deliveries
FROM (
    SELECT *, first(body) OVER (PARTITION BY event_id ORDER BY arrival_seq) AS first_body
    FROM delivered_orders WHERE authentic AND event_id <> ''
)
GROUP BY event_id
HAVING body_count > 1
