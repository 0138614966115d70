-- with: landed_records
-- Records with source fields renamed to raw-table columns.
SELECT response_id, position, geo_id, geo_name, year, population, slug FROM landed_records
