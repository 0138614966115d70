-- with: landed_records
-- Raw rows appended by one ingest of the landing.
SELECT geo_id, geo_name, year, population, slug, snapshot_date AS extracted_at FROM landed_records
