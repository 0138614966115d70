-- with: snapshot_values
-- Least-squares line through each geography's newest values, at the year of the newest snapshot.
SELECT geo_id, CAST((SELECT year(max(extracted_at)) FROM snapshot_values) AS INTEGER) AS target_year,
       regr_avgy(population, year) + regr_slope(population, year)
         * ((SELECT year(max(extracted_at)) FROM snapshot_values) - regr_avgx(population, year)) AS projected_population,
       count(*) AS n_years, max(year) AS last_year
FROM (SELECT geo_id, year, arg_max(population, extracted_at) AS population FROM snapshot_values GROUP BY geo_id, year) AS newest
WHERE population >= 0 GROUP BY geo_id HAVING count(*) > 1
