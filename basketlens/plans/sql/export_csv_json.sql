-- Records written per export format: one per current purchase.
WITH n AS (SELECT count(DISTINCT transaction_id) AS c FROM purchases)
SELECT 'csv' AS format, c AS rows FROM n UNION ALL SELECT 'json', c FROM n
