-- Lifetime-value proxy: frequency x average order value / 100.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1)
SELECT customer_id, count(*) AS frequency, avg(amount) AS avg_order_value,
       count(*) * avg(amount) / 100.0 AS clv_score
FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
