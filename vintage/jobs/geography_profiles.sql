-- Name and yearly series of every geography of the newest snapshot.
WITH kept AS (
  SELECT trim(replace(upper(geo_id), 'ẞ', 'SS'), ' ') AS geo_id, trim(replace(upper(geo_name), 'ẞ', 'SS'), ' ') AS geo_name,
         CAST(year AS INTEGER) AS year, CAST(trunc(population) AS INTEGER) AS population, extracted_at
  FROM population_raw
  WHERE geo_id IS NOT NULL AND trim(geo_id, ' ') <> '' AND year IS NOT NULL AND population IS NOT NULL
), newest AS (
  SELECT * FROM kept WHERE extracted_at = (SELECT max(extracted_at) FROM kept) AND population >= 0
), points AS (
  SELECT geo_id, year, max(population) AS population FROM newest GROUP BY geo_id, year
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY population DESC) AS INTEGER) AS top_rank,
         lag(population) OVER (PARTITION BY geo_id ORDER BY year) AS before
  FROM points
), names AS (
  SELECT geo_id, geo_name FROM newest WHERE geo_name <> '' GROUP BY geo_id, geo_name
  QUALIFY row_number() OVER (PARTITION BY geo_id ORDER BY count(DISTINCT year) DESC, geo_name) = 1
)
SELECT geo_id, any_value(geo_name) AS geo_name,
       list({'year': year, 'population': population,
             'evolution_rate': CASE WHEN before IS NULL OR before = 0 THEN 0.0
                                    ELSE CAST((CAST(population AS BIGINT) - before) * 100 AS DOUBLE) / before END,
             'top_rank': top_rank} ORDER BY year) AS series
FROM ranked LEFT JOIN names USING (geo_id) GROUP BY geo_id
