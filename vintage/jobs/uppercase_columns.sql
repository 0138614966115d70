-- Code and name upper-cased with the full mapping (DuckDB maps ß to ẞ, the full mapping is SS).
SELECT replace(upper(geo_id), 'ẞ', 'SS') AS geo_id, replace(upper(geo_name), 'ẞ', 'SS') AS geo_name,
       year, population, slug, extracted_at
FROM population_raw
