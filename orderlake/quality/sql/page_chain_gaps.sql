-- uses: page_contents
WITH links AS (
    SELECT CAST(fetched_at AS DATE) AS extract_date, entity, request_cursor,
           json_type(content, '$.edges') IS NOT DISTINCT FROM 'ARRAY' AS usable,
           content ->> '$.pageInfo.endCursor' AS end_cursor, (content -> '$.pageInfo.hasNextPage') = 'true' AS has_next
    FROM page_contents
), chains AS (
    SELECT extract_date, entity, count(*) AS page_count, count(*) FILTER (NOT usable) AS unusable_pages,
           page_count - unusable_pages - count(DISTINCT (request_cursor, end_cursor)) FILTER (usable) AS repeated_pages,
           bool_or(usable AND request_cursor IS NULL) AS has_start,
           coalesce(list_distinct(list(request_cursor) FILTER (usable)), []) AS requested,
           coalesce(list_distinct(list(end_cursor) FILTER (usable)), []) AS ended,
           coalesce(list_distinct(list(end_cursor) FILTER (usable AND has_next)), []) AS promised
    FROM links
    GROUP BY extract_date, entity
)
SELECT extract_date, entity, page_count, unusable_pages, repeated_pages,
       len(promised) - len(list_intersect(promised, requested)) AS missing_next,
       len(requested) - len(list_intersect(requested, ended)) AS missing_previous,
       has_start AND missing_next = 0 AND missing_previous = 0 AS is_complete
FROM chains
