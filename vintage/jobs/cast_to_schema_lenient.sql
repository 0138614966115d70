-- Raw rows cast to the silver types; a value that does not convert becomes NULL.
SELECT geo_id, geo_name, TRY_CAST(year AS INTEGER) AS year,
       TRY_CAST(trunc(population) AS INTEGER) AS population, slug,
       TRY_CAST(extracted_at AS DATE) AS extracted_at
FROM population_raw
