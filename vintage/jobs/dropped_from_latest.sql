-- with: silver_history
-- (code, year) pairs of the previous snapshot that the newest one lacks.
SELECT geo_id, year, prev AS previous_population, p AS previous_extracted_at
FROM (
  SELECT geo_id, year, p,
         max(population) FILTER (WHERE extracted_at = p) AS prev,
         count(*) FILTER (WHERE extracted_at = l) AS n_last
  FROM silver_history,
       (SELECT max(extracted_at) AS l FROM silver_history) AS dl,
       (SELECT max(extracted_at) AS p FROM silver_history
         WHERE extracted_at < (SELECT max(extracted_at) FROM silver_history)) AS dp
  WHERE extracted_at = l OR extracted_at = p
  GROUP BY geo_id, year, p
) AS pairs
WHERE prev IS NOT NULL AND n_last = 0
