-- Raw rows with a NULL or space-only code, or a NULL year or population.
SELECT count(*) FILTER (
         WHERE geo_id IS NULL OR trim(geo_id, ' ') = '' OR year IS NULL OR population IS NULL
       ) AS n_blank_rows
FROM population_raw
