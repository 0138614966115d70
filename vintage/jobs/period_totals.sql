-- with: silver_current
-- Total population per year in the newest snapshot.
SELECT year, CAST(sum(population) AS BIGINT) AS total_population FROM silver_current GROUP BY year
