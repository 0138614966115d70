-- with: period_totals, rank_in_period, positive_growth
-- The three gold tables as (mart, code, year, value) rows.
SELECT 'totals' AS mart, CAST(NULL AS VARCHAR) AS geo_id, year, CAST(total_population AS DOUBLE) AS value
FROM period_totals
UNION ALL
SELECT 'ranks', geo_id, year, CAST(top_rank AS DOUBLE) FROM rank_in_period
UNION ALL
SELECT 'growth', geo_id, year, evolution_rate FROM positive_growth
