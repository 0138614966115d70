-- Code and name without leading and trailing U+0020 spaces.
SELECT trim(geo_id, ' ') AS geo_id, trim(geo_name, ' ') AS geo_name, year, population, slug, extracted_at
FROM population_raw
