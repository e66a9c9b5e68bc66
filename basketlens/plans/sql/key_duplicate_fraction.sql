-- Share of repeated values per identifying column, null counted once.
WITH u AS (
SELECT 'shoppers' AS "table", 'customer_id' AS "column", count(*) AS n_rows, count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM shoppers
UNION ALL SELECT 'purchases' AS "table", 'transaction_id' AS "column", count(*) AS n_rows, count(DISTINCT transaction_id) + max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM purchases
UNION ALL SELECT 'purchases' AS "table", 'customer_id' AS "column", count(*) AS n_rows, count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM purchases
UNION ALL SELECT 'catalogue' AS "table", 'product_id' AS "column", count(*) AS n_rows, count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM catalogue
UNION ALL SELECT 'promo_offers' AS "table", 'promo_id' AS "column", count(*) AS n_rows, count(DISTINCT promo_id) + max(CASE WHEN promo_id IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM promo_offers
UNION ALL SELECT 'partner_feed' AS "table", 'txn_ref' AS "column", count(*) AS n_rows, count(DISTINCT txn_ref) + max(CASE WHEN txn_ref IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM partner_feed)
SELECT "table", "column", n_rows, coalesce(n_distinct, 0) AS n_distinct,
       CASE WHEN n_rows = 0 THEN 0.0 ELSE (n_rows - coalesce(n_distinct, 0)) / n_rows END AS duplicate_fraction
FROM u
