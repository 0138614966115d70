-- with: landed_status
-- Status class and record count of every landed response.
SELECT response_id, run_id, request_url, attempt, status_class,
       CASE WHEN status_class = 'ok' THEN CAST(json_array_length(body, '$.data') AS BIGINT)
            ELSE CAST(0 AS BIGINT) END AS n_records
FROM landed_status
