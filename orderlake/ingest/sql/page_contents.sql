SELECT page_id, entity, timezone('UTC', fetched_at) AS fetched_at, request_cursor,
       json_extract(try_cast(body AS JSON), '$.data.' || entity) AS content
FROM api_pages
