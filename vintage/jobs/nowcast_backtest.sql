-- with: snapshot_values
-- The nowcast of every snapshot date beside the newest value of its year.
SELECT snapshot_date, geo_id, target_year, projected_population, published.population AS published_population,
       projected_population / nullif(published.population, 0) AS ratio
FROM (
  SELECT snapshot_date, geo_id, CAST(year(snapshot_date) AS INTEGER) AS target_year,
         regr_avgy(population, year) + regr_slope(population, year)
           * (year(snapshot_date) - regr_avgx(population, year)) AS projected_population
  FROM (
    SELECT days.extracted_at AS snapshot_date, geo_id, year, arg_max(population, v.extracted_at) AS population
    FROM (SELECT DISTINCT extracted_at FROM snapshot_values) AS days
    JOIN snapshot_values AS v ON v.extracted_at <= days.extracted_at
    GROUP BY days.extracted_at, geo_id, year
  ) AS known
  WHERE population >= 0 GROUP BY snapshot_date, geo_id HAVING count(*) > 1
) AS lines
JOIN (SELECT geo_id, year AS target_year, arg_max(population, extracted_at) AS population
      FROM snapshot_values GROUP BY geo_id, year) AS published USING (geo_id, target_year)
WHERE published.population >= 0
