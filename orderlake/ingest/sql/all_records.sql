-- uses: stored_records, page_contents, delivered_orders, field_rules
-- Every record of the store, the pages and the deliveries, with its fault and the values that queries compare.
WITH records AS (
    SELECT 'stored' AS origin, entity, 0::BIGINT AS arrival, 0 AS record_pos,
           timezone('UTC', loaded_at) AS written_at, record
    FROM stored_records
    UNION ALL
    SELECT 'batch', entity, page_id, (place - 1)::INTEGER, fetched_at, coalesce(edge -> '$.node', 'null')
    FROM page_contents, unnest(json_extract(content, '$.edges[*]')) WITH ORDINALITY edges(edge, place)
    UNION ALL
    SELECT 'webhook', 'orders', arrival_seq, 0, received_at, record FROM delivered_orders WHERE record IS NOT NULL
), dated AS (
    SELECT *, map_from_entries([
        (name, timezone('UTC', try_cast(regexp_extract(
            json_extract_string(record, '$.' || name),
            '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)))
        FOR name IN ['createdAt', 'processedAt', 'updatedAt']]) AS times
    FROM records
)
SELECT * EXCLUDE (times),
       (list_position(['stored', 'batch', 'webhook'], origin), arrival, record_pos) AS precedence,
       CASE WHEN json_type(record, '$.id') = 'VARCHAR' THEN record ->> '$.id' END AS gid,
       times['updatedAt'] AS updated_at,
       times['processedAt'] AS processed_at,
       record ->> '$.customer.id' AS customer_gid,
       record ->> '$.totalPriceSet.shopMoney.amount' AS total_text,
       try_cast(total_text AS DECIMAL(12, 2)) AS total_amount,
       [{id: edge ->> '$.node.id', sku: edge ->> '$.node.sku', quantity: edge ->> '$.node.quantity',
         price: edge ->> '$.node.originalUnitPriceSet.shopMoney.amount'}
        FOR edge IN json_extract(record, '$.lineItems.edges[*]')] AS lines,
       (SELECT arg_min(path, rule_no)
        FROM field_rules rule
        WHERE rule.entity = dated.entity
          AND NOT (path LIKE 'customer%' AND (record ->> '$.customer') IS NULL)
          AND (json_type(record, json_path) IS DISTINCT FROM wanted_type OR path LIKE '%At' AND times[path] IS NULL)
       ) AS fault
FROM dated
