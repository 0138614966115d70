-- with: silver_history
-- Total population and row count per year in every snapshot.
SELECT extracted_at, year, CAST(sum(population) AS BIGINT) AS total_population, count(*) AS n_rows
FROM silver_history GROUP BY extracted_at, year
