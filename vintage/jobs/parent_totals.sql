-- with: landed_records
-- Children added up to the parent that their run requested.
SELECT snapshot_date, geo_level, parent_geo_id, year, count(*) AS n_children, sum(population) AS total_population
FROM (
  SELECT r.snapshot_date, geo_level, parent_geo_id, year, trim(replace(upper(geo_id), 'ẞ', 'SS'), ' ') AS child, max(population) AS population
  FROM landed_records AS r
  JOIN (SELECT DISTINCT response_id, run_id FROM api_responses) AS a USING (response_id)
  JOIN extraction_runs USING (run_id)
  WHERE trim(geo_id, ' ') <> '' AND year IS NOT NULL AND population >= 0
  GROUP BY ALL
) AS children
WHERE child <> 'NAT0000000' GROUP BY ALL
