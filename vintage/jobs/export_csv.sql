-- with: rank_in_period
-- The ranks as read back from CSV: an empty name reads back as NULL.
SELECT geo_id, nullif(geo_name, '') AS geo_name, year, population, top_rank FROM rank_in_period
