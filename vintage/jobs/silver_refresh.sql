-- with: silver_current
-- Both silver tables, stacked.
SELECT 'history' AS layer, * FROM silver_history
UNION ALL
SELECT 'current' AS layer, * FROM silver_current
