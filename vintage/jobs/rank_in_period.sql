-- with: silver_current
-- Rank within the year, largest population first; ties share a rank and leave a gap.
SELECT geo_id, geo_name, year, population,
       CAST(rank() OVER (PARTITION BY year ORDER BY population DESC) AS INTEGER) AS top_rank
FROM silver_current
