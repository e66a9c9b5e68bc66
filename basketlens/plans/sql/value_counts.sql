-- Frequency of each stored value of the categorical columns.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1)
SELECT 'channel' AS "column", channel AS value, count(*) AS count FROM cur GROUP BY 2
UNION ALL SELECT 'payment_method', payment_method, count(*) FROM cur GROUP BY 2
UNION ALL SELECT 'promo_code_applied', promo_code_applied, count(*) FROM cur GROUP BY 2
