-- with: landed_records
-- Renamed records stamped with the date of their run.
SELECT response_id, position, geo_id, geo_name, year, population, slug,
       snapshot_date AS extracted_at
FROM landed_records
