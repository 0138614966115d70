-- Raw rows of the newest snapshot date.
SELECT * FROM population_raw WHERE extracted_at = (SELECT max(extracted_at) FROM population_raw)
