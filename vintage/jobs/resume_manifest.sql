-- with: request_manifest, landed_status
-- Requests of each run date that no landed response served (ok or empty).
SELECT m.snapshot_date, m.url, min(m.year) AS year
FROM request_manifest AS m
WHERE NOT EXISTS (
  SELECT 1 FROM landed_status AS s
  WHERE s.snapshot_date = m.snapshot_date AND s.request_url = m.url
    AND s.status_class IN ('ok', 'empty'))
GROUP BY m.snapshot_date, m.url
