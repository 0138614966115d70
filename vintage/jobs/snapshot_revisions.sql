-- with: silver_history
-- Estimates present in both of the two newest snapshots whose values differ.
SELECT geo_id, year, prev AS previous_population, last AS latest_population,
       CAST(last AS BIGINT) - CAST(prev AS BIGINT) AS change,
       p AS previous_extracted_at, l AS latest_extracted_at
FROM (
  SELECT geo_id, year, l, p,
         max(population) FILTER (WHERE extracted_at = p) AS prev,
         max(population) FILTER (WHERE extracted_at = l) AS last
  FROM silver_history,
       (SELECT max(extracted_at) AS l FROM silver_history) AS dl,
       (SELECT max(extracted_at) AS p FROM silver_history
         WHERE extracted_at < (SELECT max(extracted_at) FROM silver_history)) AS dp
  WHERE extracted_at = l OR extracted_at = p
  GROUP BY geo_id, year, l, p
) AS pairs
WHERE prev IS NOT NULL AND last IS NOT NULL AND prev <> last
