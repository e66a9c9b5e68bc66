WITH current_rows AS (
  SELECT * FROM purchases
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
lines AS (
  SELECT DISTINCT basket_id, product_id FROM current_rows
  WHERE product_id IS NOT NULL AND coalesce(quantity, 0) >= 0
),
single AS (SELECT product_id, count(*) AS n FROM lines GROUP BY product_id),
total AS (SELECT count(DISTINCT basket_id) AS n FROM lines),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM lines a JOIN lines b ON a.basket_id = b.basket_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, baskets, baskets / t.n AS support, baskets / a.n AS confidence_ab, baskets / b.n AS confidence_ba,
  baskets / a.n * t.n / b.n AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b, total t
