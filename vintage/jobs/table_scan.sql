-- The raw table as stored.
SELECT * FROM population_raw
