-- Measures scaled to [0, 1] by their global min and max.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1),
m AS (SELECT min(quantity)::DOUBLE AS q0, max(quantity)::DOUBLE AS q1, min(unit_price) AS u0, max(unit_price) AS u1,
             min(amount) AS a0, max(amount) AS a1 FROM cur)
SELECT transaction_id,
       CASE WHEN q1 > q0 THEN (quantity - q0) / (q1 - q0) ELSE quantity::DOUBLE END AS quantity,
       CASE WHEN u1 > u0 THEN (unit_price - u0) / (u1 - u0) ELSE unit_price END AS unit_price,
       CASE WHEN a1 > a0 THEN (amount - a0) / (a1 - a0) ELSE amount END AS amount
FROM cur, m
