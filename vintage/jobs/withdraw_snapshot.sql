-- with: silver_history
-- Both silver tables without the newest raw snapshot date.
SELECT 'history' AS layer, * FROM silver_history
WHERE extracted_at < (SELECT max(CAST(extracted_at AS DATE)) FROM population_raw)
UNION ALL
SELECT 'current' AS layer, * FROM silver_history
WHERE extracted_at = (SELECT max(extracted_at) FROM silver_history
                      WHERE extracted_at < (SELECT max(CAST(extracted_at AS DATE)) FROM population_raw))
