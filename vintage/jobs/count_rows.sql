-- Number of stored raw rows.
SELECT count(*) AS n_rows FROM population_raw
