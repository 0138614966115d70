-- Raw rows whose code, year and population are all present.
SELECT * FROM population_raw
WHERE geo_id IS NOT NULL AND trim(geo_id, ' ') <> '' AND year IS NOT NULL AND population IS NOT NULL
