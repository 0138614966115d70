-- Counts of the 100 newest snapshot dates, newest first.
SELECT extracted_at, count(geo_id) AS total_rows FROM population_raw
GROUP BY extracted_at ORDER BY extracted_at DESC LIMIT 100
