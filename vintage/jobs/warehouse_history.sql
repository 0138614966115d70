-- with: snapshot_values
-- One row per unbroken run of snapshot dates with the same value.
SELECT geo_id, year, population, min(extracted_at) AS valid_from, max(extracted_at) AS valid_to,
       count(*) AS n_snapshots, max(extracted_at) = (SELECT max(extracted_at) FROM snapshot_values) AS is_current
FROM (
  SELECT *, sum(starts) OVER (PARTITION BY geo_id, year ORDER BY place) AS run
  FROM (
    SELECT *, CASE WHEN lag(place) OVER pair = place - 1 AND lag(population) OVER pair = population
                   THEN 0 ELSE 1 END AS starts
    FROM snapshot_values
    JOIN (SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS place
          FROM (SELECT DISTINCT extracted_at FROM snapshot_values) AS days) AS dates USING (extracted_at)
    WINDOW pair AS (PARTITION BY geo_id, year ORDER BY place)
  ) AS marked
) AS runs
GROUP BY geo_id, year, population, run
