-- RFM for 2023-07-01..2023-09-30 with reference date 2023-10-01.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1)
SELECT customer_id,
       CAST(date_diff('day', max(date), DATE '2023-10-01') AS INTEGER) AS recency_days,
       count(*) AS frequency, sum(amount) AS monetary, avg(amount) AS avg_order_value,
       max(amount) AS max_basket_size
FROM cur WHERE customer_id IS NOT NULL AND date BETWEEN DATE '2023-07-01' AND DATE '2023-09-30'
GROUP BY customer_id
