-- Spend strength per customer and product with dense string-order indexes.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1),
p AS (SELECT customer_id, product_id, sum(amount) AS strength, count(*) AS n_purchases FROM cur
      WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT customer_id, product_id,
       CAST(dense_rank() OVER (ORDER BY customer_id COLLATE "C") - 1 AS INTEGER) AS user_index,
       CAST(dense_rank() OVER (ORDER BY product_id COLLATE "C") - 1 AS INTEGER) AS item_index,
       strength, n_purchases
FROM p
