-- with: merged_current
-- Gold tables after carrying the landing through all layers.
SELECT 'totals' AS mart, CAST(NULL AS VARCHAR) AS geo_id, year,
       CAST(sum(population) AS DOUBLE) AS value
FROM merged_current GROUP BY year
UNION ALL
SELECT 'ranks', geo_id, year,
       CAST(rank() OVER (PARTITION BY year ORDER BY population DESC) AS DOUBLE)
FROM merged_current
UNION ALL
SELECT 'growth', geo_id, year, rate FROM (
  SELECT geo_id, year,
         CASE WHEN prev IS NULL OR prev = 0 THEN 0.0
              ELSE CAST((CAST(population AS BIGINT) - prev) * 100 AS DOUBLE) / CAST(prev AS DOUBLE)
         END AS rate
  FROM (SELECT *, lag(population) OVER (PARTITION BY geo_id
                    ORDER BY year, population, geo_name ASC NULLS FIRST) AS prev
        FROM merged_current) AS lagged
) AS rates
WHERE rate > 0
