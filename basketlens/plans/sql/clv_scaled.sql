-- Lifetime-value score scaled to [0, 1) from snapshot RFM.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1),
k AS (SELECT * FROM cur WHERE customer_id IS NOT NULL),
s AS (SELECT max(date) AS snap FROM k),
r AS (SELECT customer_id,
             CAST(date_diff('day', max(date), (SELECT snap FROM s)) AS INTEGER) AS recency_days,
             count(*) AS frequency, sum(amount) AS monetary, sum(amount) / count(*) AS avg_order_value
      FROM k GROUP BY customer_id),
w AS (SELECT *, avg_order_value * frequency *
             ln(1 + frequency / (CASE WHEN recency_days = 0 THEN 1 ELSE recency_days END)) AS raw FROM r)
SELECT customer_id, recency_days, frequency, monetary, avg_order_value,
       (raw - (SELECT min(raw) FROM w)) / ((SELECT max(raw) FROM w) - (SELECT min(raw) FROM w) + 1e-9) AS clv_score
FROM w
