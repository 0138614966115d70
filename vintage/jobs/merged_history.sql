-- with: raw_after_ingest
-- Silver history over the raw table after the landing was appended.
SELECT trim(replace(upper(geo_id), 'ẞ', 'SS'), ' ') AS geo_id,
       trim(replace(upper(geo_name), 'ẞ', 'SS'), ' ') AS geo_name,
       CAST(year AS INTEGER) AS year,
       CAST(trunc(population) AS INTEGER) AS population,
       slug,
       CAST(extracted_at AS DATE) AS extracted_at
FROM (
  SELECT * FROM raw_after_ingest
  WHERE geo_id IS NOT NULL AND trim(geo_id, ' ') <> '' AND year IS NOT NULL AND population IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY geo_id, year, extracted_at
    ORDER BY geo_name DESC NULLS LAST, population DESC NULLS LAST, slug DESC NULLS LAST) = 1
) AS one_per_key
