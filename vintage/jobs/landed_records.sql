-- with: landed_status
-- One row per record of every ok response, with its 0-based position.
SELECT response_id, snapshot_date, CAST(i AS INTEGER) AS position,
       json_extract_string(r, '$."Geo ID"') AS geo_id,
       json_extract_string(r, '$."Geo Name"') AS geo_name,
       CAST(json_extract_string(r, '$.Year') AS BIGINT) AS year,
       CAST(json_extract_string(r, '$.Population') AS DOUBLE) AS population,
       json_extract_string(r, '$.Slug') AS slug,
       r AS record
FROM (
  SELECT response_id, snapshot_date, i, json_extract(body, '$.data[' || i || ']') AS r
  FROM (
    SELECT response_id, snapshot_date, body,
           unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS i
    FROM landed_status WHERE status_class = 'ok'
  ) AS positions
) AS records
