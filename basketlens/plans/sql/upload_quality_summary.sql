-- Null and duplicate-key percentages per table with a traffic light at 5 %.
WITH u AS (
SELECT 'shoppers' AS "table", (SELECT count(*) FROM shoppers) AS n, (SELECT sum(v) FROM (UNPIVOT (SELECT sum((COLUMNS(*) IS NULL)::BIGINT) FROM shoppers) ON COLUMNS(*) INTO NAME k VALUE v)) AS nulls, (SELECT count(*) FROM (DESCRIBE shoppers)) AS ncol, (SELECT count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM shoppers) AS d
UNION ALL SELECT 'purchases' AS "table", (SELECT count(*) FROM purchases) AS n, (SELECT sum(v) FROM (UNPIVOT (SELECT sum((COLUMNS(*) IS NULL)::BIGINT) FROM purchases) ON COLUMNS(*) INTO NAME k VALUE v)) AS nulls, (SELECT count(*) FROM (DESCRIBE purchases)) AS ncol, (SELECT count(DISTINCT transaction_id) + max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) FROM purchases) AS d
UNION ALL SELECT 'catalogue' AS "table", (SELECT count(*) FROM catalogue) AS n, (SELECT sum(v) FROM (UNPIVOT (SELECT sum((COLUMNS(*) IS NULL)::BIGINT) FROM catalogue) ON COLUMNS(*) INTO NAME k VALUE v)) AS nulls, (SELECT count(*) FROM (DESCRIBE catalogue)) AS ncol, (SELECT count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) FROM catalogue) AS d
UNION ALL SELECT 'promo_offers' AS "table", (SELECT count(*) FROM promo_offers) AS n, (SELECT sum(v) FROM (UNPIVOT (SELECT sum((COLUMNS(*) IS NULL)::BIGINT) FROM promo_offers) ON COLUMNS(*) INTO NAME k VALUE v)) AS nulls, (SELECT count(*) FROM (DESCRIBE promo_offers)) AS ncol, (SELECT count(DISTINCT promo_id) + max(CASE WHEN promo_id IS NULL THEN 1 ELSE 0 END) FROM promo_offers) AS d),
p AS (SELECT "table", n, CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * nulls / (n * ncol) END AS null_pct,
             CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * (n - d) / n END AS duplicate_key_pct FROM u)
SELECT "table", null_pct, duplicate_key_pct,
       CASE WHEN n > 0 AND null_pct < 5 AND duplicate_key_pct < 5 THEN 'green' ELSE 'red' END AS status FROM p
