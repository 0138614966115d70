-- One whole raw row per stored key: the largest (geo_name, population, slug), NULLs smallest.
SELECT * FROM population_raw
QUALIFY row_number() OVER (
  PARTITION BY geo_id, year, extracted_at
  ORDER BY geo_name DESC NULLS LAST, population DESC NULLS LAST, slug DESC NULLS LAST) = 1
