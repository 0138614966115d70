-- Raw rows with a non-NULL code per snapshot date.
SELECT extracted_at, count(geo_id) AS total_rows FROM population_raw GROUP BY extracted_at
