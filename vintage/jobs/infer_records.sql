-- with: landed_records
-- Narrowest type holding every non-null value of each record field.
SELECT field,
       CASE WHEN count(t) = 0 THEN 'string'
            WHEN bool_and(t IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(t IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(t = 'BOOLEAN') THEN 'boolean'
            ELSE 'string' END AS data_type
FROM (
  SELECT k AS field, nullif(json_type(record, '$."' || k || '"'), 'NULL') AS t
  FROM (SELECT record, unnest(json_keys(record)) AS k FROM landed_records) AS keyed
) AS typed
GROUP BY field
