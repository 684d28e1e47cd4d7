-- uses: order_sightings
WITH latest AS (FROM order_sightings QUALIFY precedence = max(precedence) OVER (PARTITION BY origin, gid))
SELECT gid AS order_gid, api.updated_at AS api_updated_at, hook.updated_at AS webhook_updated_at,
       api.total_amount AS api_total, hook.total_amount AS webhook_total,
       CASE WHEN hook.gid IS NULL THEN 'api_only'
            WHEN api.gid IS NULL THEN 'webhook_only'
            WHEN api.updated_at > hook.updated_at THEN 'api_newer'
            WHEN api.updated_at < hook.updated_at THEN 'webhook_newer'
            WHEN api.total_amount IS DISTINCT FROM hook.total_amount
              OR api.customer_gid IS DISTINCT FROM hook.customer_gid
              OR len(api.lines) <> len(hook.lines) THEN 'conflict'
            ELSE 'same' END AS verdict
FROM (FROM latest WHERE origin = 'batch') api FULL JOIN (FROM latest WHERE origin = 'webhook') hook USING (gid)
