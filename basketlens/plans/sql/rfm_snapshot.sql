-- RFM against the latest purchase date of the data.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1),
k AS (SELECT * FROM cur WHERE customer_id IS NOT NULL),
s AS (SELECT max(date) AS snap FROM k)
SELECT customer_id, max(date) AS last_purchase,
       CAST(date_diff('day', max(date), (SELECT snap FROM s)) AS INTEGER) AS recency_days,
       count(*) AS frequency, sum(amount) AS monetary, sum(amount) / count(*) AS avg_order_value
FROM k GROUP BY customer_id
