-- with: landed_records
-- One row per record of every ok response, with the source field names.
SELECT response_id, position, geo_id AS "Geo ID", geo_name AS "Geo Name", year AS "Year",
       population AS "Population", slug AS "Slug"
FROM landed_records
