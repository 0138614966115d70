-- with: fetch_audit
-- Per run: planned requests, landed responses by class, records, finished.
SELECT r.run_id, r.snapshot_date, r.parent_geo_id,
       CAST(greatest(r.year_to - r.year_from, 0) AS INTEGER) AS n_requested,
       CAST(coalesce(a.n_landed, 0) AS BIGINT) AS n_landed,
       CAST(coalesce(a.n_ok, 0) AS BIGINT) AS n_ok,
       CAST(coalesce(a.n_empty, 0) AS BIGINT) AS n_empty,
       CAST(coalesce(a.n_malformed, 0) AS BIGINT) AS n_malformed,
       CAST(coalesce(a.n_failed, 0) AS BIGINT) AS n_failed,
       CAST(coalesce(a.n_records, 0) AS BIGINT) AS n_records,
       r.finished_at IS NOT NULL AS finished
FROM extraction_runs AS r
LEFT JOIN (
  SELECT run_id, count(*) AS n_landed,
         count(*) FILTER (WHERE status_class = 'ok') AS n_ok,
         count(*) FILTER (WHERE status_class = 'empty') AS n_empty,
         count(*) FILTER (WHERE status_class = 'malformed') AS n_malformed,
         count(*) FILTER (WHERE status_class = 'failed') AS n_failed,
         sum(n_records) AS n_records
  FROM fetch_audit GROUP BY run_id
) AS a ON a.run_id = r.run_id
