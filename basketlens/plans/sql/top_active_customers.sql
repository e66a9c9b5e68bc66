-- The 100000 customers with most current purchases.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1),
n AS (SELECT customer_id, count(*) AS n_purchases FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, n_purchases,
       CAST(row_number() OVER (ORDER BY n_purchases DESC, customer_id) AS INTEGER) AS rank
FROM n QUALIFY rank <= 100000
