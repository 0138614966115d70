-- with: bronze_ingest
-- The existing raw rows plus the appended ones.
SELECT geo_id, geo_name, year, population, slug, extracted_at FROM population_raw
UNION ALL
SELECT * FROM bronze_ingest
