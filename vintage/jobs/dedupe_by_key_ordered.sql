-- One raw row per stored key: the largest population (NULL last), then as dedupe_by_key.
SELECT * FROM population_raw
QUALIFY row_number() OVER (
  PARTITION BY geo_id, year, extracted_at
  ORDER BY population DESC NULLS LAST, geo_name DESC NULLS LAST, slug DESC NULLS LAST) = 1
