-- Stored keys held by two or more raw rows (NULLs group together).
SELECT count(*) FILTER (WHERE n > 1) AS n_duplicate_keys
FROM (SELECT count(*) AS n FROM population_raw GROUP BY geo_id, year, extracted_at) AS per_key
