-- Rule-based checks of customers, transactions, products and promotions.
WITH r AS (
SELECT 'shoppers' AS "table", 'required' AS rule, 'customer_id' AS "column", count(customer_id)::DOUBLE AS value, count(*) AS n FROM shoppers
UNION ALL SELECT 'shoppers', 'duplicate', 'customer_id', CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - (count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END))) / count(*) END, count(*) FROM shoppers
UNION ALL SELECT 'shoppers', 'date', 'signup_date', count(*) FILTER (WHERE signup_date IS NOT NULL AND signup_date <> '' AND (CASE WHEN regexp_matches(trim(signup_date), '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(trim(signup_date), '%Y-%m-%d') WHEN regexp_matches(trim(signup_date), '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(trim(signup_date), '%d/%m/%Y') END) IS NULL), count(*) FROM shoppers
UNION ALL SELECT 'purchases', 'required', 'transaction_id', count(transaction_id), count(*) FROM purchases
UNION ALL SELECT 'purchases', 'required', 'customer_id', count(customer_id), count(*) FROM purchases
UNION ALL SELECT 'purchases', 'required', 'product_id', count(product_id), count(*) FROM purchases
UNION ALL SELECT 'purchases', 'required', 'date', count(date), count(*) FROM purchases
UNION ALL SELECT 'purchases', 'required', 'amount', count(amount), count(*) FROM purchases
UNION ALL SELECT 'purchases', 'duplicate', 'transaction_id', CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - (count(DISTINCT transaction_id) + max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END))) / count(*) END, count(*) FROM purchases
UNION ALL SELECT 'purchases', 'positive', 'amount', count(*) FILTER (WHERE amount <= 0), count(*) FROM purchases
UNION ALL SELECT 'catalogue', 'required', 'product_id', count(product_id), count(*) FROM catalogue
UNION ALL SELECT 'catalogue', 'duplicate', 'product_id', CASE WHEN count(*) = 0 THEN 0.0 ELSE (count(*) - (count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END))) / count(*) END, count(*) FROM catalogue
UNION ALL SELECT 'catalogue', 'positive', 'price', count(*) FILTER (WHERE price <= 0), count(*) FROM catalogue
UNION ALL SELECT 'promo_offers', 'required', 'promo_id', count(promo_id), count(*) FROM promo_offers
UNION ALL SELECT 'promo_offers', 'date', 'start_date', count(*) FILTER (WHERE start_date IS NOT NULL AND start_date <> '' AND (CASE WHEN regexp_matches(trim(start_date), '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(trim(start_date), '%Y-%m-%d') WHEN regexp_matches(trim(start_date), '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(trim(start_date), '%d/%m/%Y') END) IS NULL), count(*) FROM promo_offers
UNION ALL SELECT 'promo_offers', 'date', 'end_date', count(*) FILTER (WHERE end_date IS NOT NULL AND end_date <> '' AND (CASE WHEN regexp_matches(trim(end_date), '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(trim(end_date), '%Y-%m-%d') WHEN regexp_matches(trim(end_date), '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(trim(end_date), '%d/%m/%Y') END) IS NULL), count(*) FROM promo_offers)
SELECT "table", rule, "column", value,
       CASE rule WHEN 'required' THEN CASE WHEN value = 0 OR n = 0 THEN 'error' ELSE 'ok' END
                 WHEN 'duplicate' THEN CASE WHEN value > 0.05 THEN 'warning' ELSE 'ok' END
                 WHEN 'date' THEN CASE WHEN value > 0 THEN 'error' ELSE 'ok' END
                 ELSE CASE WHEN value > 0 THEN 'warning' ELSE 'ok' END END AS level
FROM r
