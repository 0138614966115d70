-- with: silver_history
-- Every (code, year) with its value in the newest snapshot holding it.
SELECT geo_id, year, geo_name, population, extracted_at AS latest_extracted_at, n_snapshots
FROM (
  SELECT h.*, n.n_snapshots,
         row_number() OVER (PARTITION BY h.geo_id, h.year
                            ORDER BY h.extracted_at DESC, h.population DESC,
                                     h.geo_name DESC NULLS LAST) AS rn
  FROM silver_history AS h
  JOIN (SELECT geo_id, year, count(DISTINCT extracted_at) AS n_snapshots
          FROM silver_history GROUP BY geo_id, year) AS n
    ON h.geo_id = n.geo_id AND h.year = n.year
) AS ranked
WHERE rn = 1
