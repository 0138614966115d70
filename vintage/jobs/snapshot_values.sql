-- Largest population per cleaned geography, year and snapshot date.
SELECT trim(replace(upper(geo_id), 'ẞ', 'SS'), ' ') AS geo_id, CAST(year AS INTEGER) AS year,
       CAST(extracted_at AS DATE) AS extracted_at, max(CAST(trunc(population) AS INTEGER)) AS population
FROM population_raw
WHERE geo_id IS NOT NULL AND trim(geo_id, ' ') <> '' AND year IS NOT NULL AND population IS NOT NULL
GROUP BY ALL
