-- Per canonical column of the mapped partner feed: nulls, failed conversions and status.
WITH p AS (SELECT *, trim(purchase_date) AS pd FROM partner_feed),
c AS (SELECT
  txn_ref AS transaction_id,
  CASE WHEN trim(cust_no) = '' OR lower(trim(cust_no)) = 'n/a' THEN NULL ELSE upper(trim(cust_no)) END AS customer_id,
  CASE WHEN trim(item_code) = '' OR lower(trim(item_code)) = 'n/a' THEN NULL ELSE item_code END AS product_id,
  try_cast(trim(qty) AS INTEGER) AS quantity, trim(qty) AS s_quantity,
  try_cast(trim(unit_cost) AS DOUBLE) AS unit_price, trim(unit_cost) AS s_unit_price,
  try_cast(trim(regexp_replace(trim(total_amount), '[$,]', '', 'g')) AS DOUBLE) AS amount, trim(total_amount) AS s_amount,
  coalesce(CASE WHEN regexp_matches(pd, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(pd, '%Y-%m-%d')::DATE END,
           CASE WHEN regexp_matches(pd, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(pd, '%d/%m/%Y')::DATE END,
           CASE WHEN regexp_matches(pd, '^\d{4}/\d{2}/\d{2} \d{2}:\d{2}$') THEN try_strptime(substring(pd, 1, 10), '%Y/%m/%d')::DATE END) AS date,
  pd AS s_date,
  CASE lower(trim(sales_channel)) WHEN 'store' THEN 'in-store' WHEN 'web' THEN 'online' WHEN 'app' THEN 'mobile-app'
       WHEN 'collect' THEN 'click-and-collect' END AS channel,
  CASE lower(trim(payment_type)) WHEN 'card' THEN 'card' WHEN 'cash' THEN 'cash' WHEN 'wallet' THEN 'digital-wallet'
       WHEN 'points' THEN 'loyalty-points' END AS payment_method,
  promo_code AS promo_code_applied FROM p),
f AS (SELECT 'transaction_id' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE transaction_id IS NULL) AS n_null, 0 AS n_failed FROM c
  UNION ALL SELECT 'customer_id', count(*), count(*) FILTER (WHERE customer_id IS NULL), 0 FROM c
  UNION ALL SELECT 'product_id', count(*), count(*) FILTER (WHERE product_id IS NULL), 0 FROM c
  UNION ALL SELECT 'quantity', count(*), count(*) FILTER (WHERE quantity IS NULL),
        count(*) FILTER (WHERE s_quantity <> '' AND lower(s_quantity) <> 'n/a' AND quantity IS NULL) FROM c
  UNION ALL SELECT 'unit_price', count(*), count(*) FILTER (WHERE unit_price IS NULL),
        count(*) FILTER (WHERE s_unit_price <> '' AND lower(s_unit_price) <> 'n/a' AND unit_price IS NULL) FROM c
  UNION ALL SELECT 'amount', count(*), count(*) FILTER (WHERE amount IS NULL),
        count(*) FILTER (WHERE s_amount <> '' AND lower(s_amount) <> 'n/a' AND amount IS NULL) FROM c
  UNION ALL SELECT 'date', count(*), count(*) FILTER (WHERE date IS NULL),
        count(*) FILTER (WHERE s_date <> '' AND lower(s_date) <> 'n/a' AND date IS NULL) FROM c
  UNION ALL SELECT 'channel', count(*), count(*) FILTER (WHERE channel IS NULL), 0 FROM c
  UNION ALL SELECT 'payment_method', count(*), count(*) FILTER (WHERE payment_method IS NULL), 0 FROM c
  UNION ALL SELECT 'promo_code_applied', count(*), count(*) FILTER (WHERE promo_code_applied IS NULL), 0 FROM c)
SELECT "column", n_rows, n_null, n_failed,
       CASE WHEN n_null = n_rows THEN 'all_null' WHEN n_failed > 0 THEN 'bad_values' ELSE 'ok' END AS status
FROM f
