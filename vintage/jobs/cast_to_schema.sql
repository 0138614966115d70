-- Raw rows cast to the silver types in place; fractions drop toward zero.
SELECT geo_id, geo_name, CAST(year AS INTEGER) AS year,
       CAST(trunc(population) AS INTEGER) AS population, slug,
       CAST(extracted_at AS DATE) AS extracted_at
FROM population_raw
