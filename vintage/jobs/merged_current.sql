-- with: merged_history
-- Newest snapshot of the merged history.
SELECT * FROM merged_history WHERE extracted_at = (SELECT max(extracted_at) FROM merged_history)
