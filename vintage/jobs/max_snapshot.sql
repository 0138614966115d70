-- The newest snapshot date.
SELECT max(extracted_at) AS latest_extracted_at FROM population_raw
