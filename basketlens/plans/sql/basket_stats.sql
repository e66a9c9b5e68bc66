-- Mean purchase amount and distinct purchase days per customer.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1)
SELECT customer_id, avg(amount) AS avg_basket, count(DISTINCT date) AS n_purchase_days
FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
