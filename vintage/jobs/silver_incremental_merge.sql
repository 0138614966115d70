-- with: merged_history
-- The history after merging the landing equals a full rebuild over all raw rows.
SELECT * FROM merged_history
