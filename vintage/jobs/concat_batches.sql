-- with: landed_records
-- All records of all served responses, duplicates kept.
SELECT geo_id, geo_name, year, population, slug FROM landed_records
