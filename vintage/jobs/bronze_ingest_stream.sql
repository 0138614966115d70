-- with: bronze_ingest
-- The streamed ingest ends with the same rows as the batch ingest.
SELECT * FROM bronze_ingest
