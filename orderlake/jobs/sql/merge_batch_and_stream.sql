-- uses: order_sightings
SELECT gid AS order_gid, origin AS writer, written_at, updated_at, total_text,
       count(*) OVER (PARTITION BY gid) AS write_count
FROM order_sightings
QUALIFY row_number() OVER (PARTITION BY gid ORDER BY written_at DESC, precedence DESC) = 1
