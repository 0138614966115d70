-- Raw rows that silver cannot hold, with the reason.
SELECT * FROM (
  SELECT geo_id, geo_name, year, population, slug, extracted_at,
         CASE WHEN geo_id IS NULL OR trim(geo_id, ' ') = '' OR year IS NULL OR population IS NULL THEN 'blank'
              WHEN TRY_CAST(year AS INTEGER) IS NULL OR isnan(population) OR isinf(population)
                   OR TRY_CAST(trunc(population) AS INTEGER) IS NULL
                   OR TRY_CAST(extracted_at AS DATE) IS NULL THEN 'unconvertible' END AS reason
  FROM population_raw
) AS judged WHERE reason IS NOT NULL
