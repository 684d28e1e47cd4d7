-- uses: order_sightings
SELECT arrival AS arrival_seq, gid AS order_gid, updated_at, lag(updated_at) OVER writes AS replaced_updated_at,
       lead(arrival) OVER writes IS NULL AS still_current
FROM order_sightings
WHERE origin <> 'batch'
WINDOW writes AS (PARTITION BY gid ORDER BY precedence)
QUALIFY updated_at < replaced_updated_at
