-- One request URL per run and year of its half-open range.
SELECT run_id, snapshot_date, CAST(y AS INTEGER) AS year,
       replace(url_template, '{year}', CAST(y AS VARCHAR)) AS url
FROM (SELECT *, unnest(range(year_from, year_to)) AS y FROM extraction_runs) AS years
