-- Counts before the repair, and after dropping blanks and keeping one row per key.
SELECT 'before' AS stage,
       (SELECT count(*) FROM population_raw) AS n_rows,
       (SELECT count(*) FILTER (
                 WHERE geo_id IS NULL OR trim(geo_id, ' ') = '' OR year IS NULL OR population IS NULL)
          FROM population_raw) AS n_blank_rows,
       (SELECT count(*) FILTER (WHERE n > 1)
          FROM (SELECT count(*) AS n FROM population_raw GROUP BY geo_id, year, extracted_at) AS k
       ) AS n_duplicate_keys
UNION ALL
SELECT 'after',
       (SELECT count(*)
          FROM (SELECT DISTINCT geo_id, year, extracted_at FROM population_raw
                 WHERE geo_id IS NOT NULL AND trim(geo_id, ' ') <> ''
                   AND year IS NOT NULL AND population IS NOT NULL) AS kept),
       CAST(0 AS BIGINT),
       CAST(0 AS BIGINT)
