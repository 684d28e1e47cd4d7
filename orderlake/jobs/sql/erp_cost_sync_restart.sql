-- uses: erp_cost_sync
WITH old AS (SELECT timezone('UTC', max(last_updated_at)) AS moment FROM meta_watermarks WHERE entity = 'erp_costs'),
     synced AS (
         SELECT count(*) FILTER (synced) AS rows_synced, count(*) AS stored_rows,
                sum(unit_cost * on_hand)::DECIMAL(32, 2) AS stock_value, max(bookmark) AS moment
         FROM erp_cost_sync
     )
SELECT run_name, rows_synced, stored_rows, stock_value,
       if(finished, coalesce(moment, (FROM old)), (FROM old)) AS bookmark
FROM (VALUES ('interrupted', false), ('resumed', true)) runs(run_name, finished), synced
UNION ALL
SELECT 'repeated', 0, stored_rows, stock_value, coalesce(moment, (FROM old)) FROM synced
UNION ALL
SELECT 'first', count(*), count(*), sum(unit_cost * on_hand)::DECIMAL(32, 2), max(updated_at) FROM erp_product_costs
