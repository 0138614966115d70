-- with: merged_history, merged_current
-- Both silver tables after the streamed landing was carried through all layers.
SELECT 'history' AS layer, * FROM merged_history
UNION ALL
SELECT 'current' AS layer, * FROM merged_current
