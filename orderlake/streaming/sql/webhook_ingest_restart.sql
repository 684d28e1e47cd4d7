-- uses: current_orders
SELECT gid AS order_gid, if(origin = 'webhook', 0, load_id) AS load_id,
       if(origin = 'webhook', written_at, timezone('UTC', extracted_at)) AS extracted_at,
       updated_at, total_text, customer_gid, len(lines)::INTEGER AS line_count
FROM current_orders LEFT JOIN raw_orders USING (gid)
