-- uses: all_records
WITH valid AS (FROM all_records WHERE fault IS NULL),
     copies AS (
         SELECT origin, table_name, id, count(*) AS n
         FROM (
             SELECT origin, entity AS table_name, gid AS id FROM valid
             UNION ALL
             SELECT origin, 'order_items', unnest(lines).id FROM valid WHERE entity = 'orders'
         )
         GROUP BY ALL
     )
SELECT shown_as AS origin, table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_keys, count(id) FILTER (n > 1) AS repeated_keys,
       row_count - null_keys - count(id) AS surplus_rows, null_keys + repeated_keys = 0 AS passed
FROM (
    FROM (VALUES ('stored', 'stored'), ('batch', 'incoming')) origins(origin, shown_as),
         (VALUES ('orders'), ('products'), ('customers'), ('order_items')) names(table_name)
) LEFT JOIN copies USING (origin, table_name)
GROUP BY shown_as, table_name
