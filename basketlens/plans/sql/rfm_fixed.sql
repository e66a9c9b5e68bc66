-- Recency to 2024-01-01, frequency and spend per customer.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1)
SELECT customer_id,
       CAST(date_diff('day', max(date), DATE '2024-01-01') AS INTEGER) AS recency_days,
       count(*) AS frequency, sum(amount) AS monetary, avg(amount) AS avg_order_value,
       max(amount) AS max_basket_size
FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
