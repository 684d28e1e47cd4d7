-- uses: order_sightings
-- The raw orders once the stream has run to its end.
FROM order_sightings WHERE origin <> 'batch' QUALIFY precedence = max(precedence) OVER (PARTITION BY gid)
