-- with: previous_observation
-- Percent change from the previous row, 64-bit exact before the division; 0 without a base.
SELECT geo_id, geo_name, year, population,
       CASE WHEN prev_population IS NULL OR prev_population = 0 THEN 0.0
            ELSE CAST((CAST(population AS BIGINT) - prev_population) * 100 AS DOUBLE)
                 / CAST(prev_population AS DOUBLE) END AS evolution_rate
FROM previous_observation
