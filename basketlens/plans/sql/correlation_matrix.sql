-- Pearson correlation of the measures over pairwise non-null rows.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1),
v AS (SELECT quantity::DOUBLE AS quantity, unit_price, amount FROM cur)
SELECT 'quantity' AS col_a, 'quantity' AS col_b, count(*) FILTER (WHERE quantity IS NOT NULL AND quantity IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE quantity IS NOT NULL AND quantity IS NOT NULL) >= 2 AND NOT isnan(corr(quantity, quantity)) THEN corr(quantity, quantity) END AS corr FROM v
UNION ALL
SELECT 'quantity' AS col_a, 'unit_price' AS col_b, count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL) >= 2 AND NOT isnan(corr(quantity, unit_price)) THEN corr(quantity, unit_price) END AS corr FROM v
UNION ALL
SELECT 'quantity' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE quantity IS NOT NULL AND amount IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE quantity IS NOT NULL AND amount IS NOT NULL) >= 2 AND NOT isnan(corr(quantity, amount)) THEN corr(quantity, amount) END AS corr FROM v
UNION ALL
SELECT 'unit_price' AS col_a, 'quantity' AS col_b, count(*) FILTER (WHERE unit_price IS NOT NULL AND quantity IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE unit_price IS NOT NULL AND quantity IS NOT NULL) >= 2 AND NOT isnan(corr(unit_price, quantity)) THEN corr(unit_price, quantity) END AS corr FROM v
UNION ALL
SELECT 'unit_price' AS col_a, 'unit_price' AS col_b, count(*) FILTER (WHERE unit_price IS NOT NULL AND unit_price IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE unit_price IS NOT NULL AND unit_price IS NOT NULL) >= 2 AND NOT isnan(corr(unit_price, unit_price)) THEN corr(unit_price, unit_price) END AS corr FROM v
UNION ALL
SELECT 'unit_price' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE unit_price IS NOT NULL AND amount IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE unit_price IS NOT NULL AND amount IS NOT NULL) >= 2 AND NOT isnan(corr(unit_price, amount)) THEN corr(unit_price, amount) END AS corr FROM v
UNION ALL
SELECT 'amount' AS col_a, 'quantity' AS col_b, count(*) FILTER (WHERE amount IS NOT NULL AND quantity IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE amount IS NOT NULL AND quantity IS NOT NULL) >= 2 AND NOT isnan(corr(amount, quantity)) THEN corr(amount, quantity) END AS corr FROM v
UNION ALL
SELECT 'amount' AS col_a, 'unit_price' AS col_b, count(*) FILTER (WHERE amount IS NOT NULL AND unit_price IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE amount IS NOT NULL AND unit_price IS NOT NULL) >= 2 AND NOT isnan(corr(amount, unit_price)) THEN corr(amount, unit_price) END AS corr FROM v
UNION ALL
SELECT 'amount' AS col_a, 'amount' AS col_b, count(*) FILTER (WHERE amount IS NOT NULL AND amount IS NOT NULL) AS n, CASE WHEN count(*) FILTER (WHERE amount IS NOT NULL AND amount IS NOT NULL) >= 2 AND NOT isnan(corr(amount, amount)) THEN corr(amount, amount) END AS corr FROM v
