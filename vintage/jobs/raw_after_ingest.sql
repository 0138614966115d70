-- with: bronze_ingest
-- The raw table after the landing was appended.
SELECT geo_id, geo_name, year, population, slug, extracted_at FROM population_raw
UNION ALL
SELECT * FROM bronze_ingest
