-- with: silver_current
-- Previous row of the same code in (year, population, name) order.
SELECT geo_id, geo_name, year, population,
       lag(year) OVER w AS prev_year, lag(population) OVER w AS prev_population
FROM silver_current
WINDOW w AS (PARTITION BY geo_id ORDER BY year, population, geo_name ASC NULLS FIRST)
