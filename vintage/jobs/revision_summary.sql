-- with: silver_history
-- Per (code, year): snapshots, revisions, first and newest value, largest step.
SELECT geo_id, year, count(*) AS n_snapshots,
       count(*) FILTER (WHERE d <> 0) AS n_revisions,
       CAST(arg_min(v, extracted_at) AS INTEGER) AS first_population, min(extracted_at) AS first_extracted_at,
       CAST(arg_max(v, extracted_at) AS INTEGER) AS latest_population, max(extracted_at) AS latest_extracted_at,
       coalesce(max(abs(d)), 0) AS max_abs_revision
FROM (
  SELECT *, v - lag(v) OVER (PARTITION BY geo_id, year ORDER BY extracted_at) AS d
  FROM (SELECT geo_id, year, extracted_at, CAST(max(population) AS BIGINT) AS v
          FROM silver_history GROUP BY geo_id, year, extracted_at) AS per_date
) AS steps
GROUP BY geo_id, year
