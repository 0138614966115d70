-- One row per landed response with its status class and record count.
SELECT response_id, run_id, snapshot_date, request_url, attempt, body,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
            WHEN coalesce(json_type(body, '$.data'), 'NULL') <> 'ARRAY' THEN 'malformed'
            WHEN json_array_length(body, '$.data') = 0 THEN 'empty'
            ELSE 'ok' END AS status_class
FROM (SELECT DISTINCT * FROM api_responses) AS responses
