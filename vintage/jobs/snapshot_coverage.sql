-- with: silver_history
-- Per snapshot date: geographies and (code, year) pairs held, pairs new and dropped vs the previous date.
SELECT d.extracted_at,
       (SELECT count(DISTINCT geo_id) FROM silver_history h WHERE h.extracted_at = d.extracted_at) AS n_entities,
       (SELECT count(*) FROM (SELECT DISTINCT geo_id, year FROM silver_history h
                               WHERE h.extracted_at = d.extracted_at) AS x) AS n_pairs,
       (SELECT count(*) FROM (SELECT DISTINCT geo_id, year FROM silver_history h
                               WHERE h.extracted_at = d.extracted_at
                              EXCEPT
                              SELECT DISTINCT geo_id, year FROM silver_history h
                               WHERE h.extracted_at = d.prev_date) AS x) AS n_new_pairs,
       (SELECT count(*) FROM (SELECT DISTINCT geo_id, year FROM silver_history h
                               WHERE h.extracted_at = d.prev_date
                              EXCEPT
                              SELECT DISTINCT geo_id, year FROM silver_history h
                               WHERE h.extracted_at = d.extracted_at) AS x) AS n_dropped_pairs
FROM (SELECT extracted_at, lag(extracted_at) OVER (ORDER BY extracted_at) AS prev_date
        FROM (SELECT DISTINCT extracted_at FROM silver_history) AS dates) AS d
