-- Descriptive statistics of the current purchases.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1),
num AS (
  SELECT 'quantity' AS "column", count(quantity) AS count, avg(quantity) AS mean, stddev_samp(quantity) AS std,
         min(quantity)::DOUBLE AS min, quantile_cont(quantity, 0.25) AS p25, quantile_cont(quantity, 0.5) AS p50,
         quantile_cont(quantity, 0.75) AS p75, max(quantity)::DOUBLE AS max FROM cur
  UNION ALL SELECT 'unit_price', count(unit_price), avg(unit_price), stddev_samp(unit_price), min(unit_price),
         quantile_cont(unit_price, 0.25), quantile_cont(unit_price, 0.5), quantile_cont(unit_price, 0.75), max(unit_price) FROM cur
  UNION ALL SELECT 'amount', count(amount), avg(amount), stddev_samp(amount), min(amount),
         quantile_cont(amount, 0.25), quantile_cont(amount, 0.5), quantile_cont(amount, 0.75), max(amount) FROM cur),
vc AS (SELECT 'channel' AS c, channel AS v, count(*) AS n FROM cur WHERE channel IS NOT NULL GROUP BY 2
       UNION ALL SELECT 'payment_method', payment_method, count(*) FROM cur WHERE payment_method IS NOT NULL GROUP BY 2
       UNION ALL SELECT 'promo_code_applied', promo_code_applied, count(*) FROM cur WHERE promo_code_applied IS NOT NULL GROUP BY 2),
top AS (SELECT c, count(*) AS n_unique, arg_min(v, (-n, v)) AS top, max(n) AS freq, sum(n) AS cnt FROM vc GROUP BY c)
SELECT "column", count, mean, CASE WHEN count >= 2 THEN std END AS std, min, p25, p50, p75, max,
       NULL::BIGINT AS n_unique, NULL AS top, NULL::BIGINT AS freq FROM num
UNION ALL
SELECT c, cnt, NULL, NULL, NULL, NULL, NULL, NULL, NULL, n_unique, top, freq FROM top
