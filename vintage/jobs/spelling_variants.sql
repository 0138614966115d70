-- Stored codes of one snapshot and year that collide once upper-cased and stripped.
SELECT extracted_at, geo_id, year, stored_geo_id, n_variants
FROM (
  SELECT *, count(*) OVER (PARTITION BY extracted_at, geo_id, year) AS n_variants
  FROM (
    SELECT extracted_at, year, stored_geo_id,
           trim(replace(upper(stored_geo_id), 'ẞ', 'SS'), ' ') AS geo_id
    FROM (SELECT DISTINCT extracted_at, year, geo_id AS stored_geo_id FROM population_raw
           WHERE geo_id IS NOT NULL AND trim(geo_id, ' ') <> '' AND year IS NOT NULL
             AND population IS NOT NULL) AS stored
  ) AS cleaned
) AS counted
WHERE n_variants > 1
