-- with: silver_history
-- History rows of the newest snapshot date.
SELECT * FROM silver_history WHERE extracted_at = (SELECT max(extracted_at) FROM silver_history)
