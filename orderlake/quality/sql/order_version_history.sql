-- uses: order_sightings
WITH versions AS (
    SELECT *, count(*) OVER same AS sighting_count FROM order_sightings
    WINDOW same AS (PARTITION BY gid, updated_at)
    QUALIFY precedence = max(precedence) OVER same
)
SELECT gid AS order_gid, row_number() OVER in_time AS version_no, updated_at AS valid_from,
       lead(updated_at) OVER in_time AS valid_to, origin, total_amount, len(lines)::INTEGER AS line_count,
       sighting_count
FROM versions
WINDOW in_time AS (PARTITION BY gid ORDER BY updated_at)
