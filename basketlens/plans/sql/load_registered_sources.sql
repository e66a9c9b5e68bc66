-- Purchases and the mapped partner feed united with their source name.
WITH p AS (SELECT *, trim(purchase_date) AS pd FROM partner_feed)
SELECT 'purchases' AS source, transaction_id, customer_id, product_id, quantity, unit_price, amount, date, channel,
       payment_method, promo_code_applied FROM purchases
UNION ALL
SELECT 'partner_feed', txn_ref,
       CASE WHEN trim(cust_no) = '' OR lower(trim(cust_no)) = 'n/a' THEN NULL ELSE upper(trim(cust_no)) END,
       CASE WHEN trim(item_code) = '' OR lower(trim(item_code)) = 'n/a' THEN NULL ELSE item_code END,
       try_cast(trim(qty) AS INTEGER), try_cast(trim(unit_cost) AS DOUBLE),
       try_cast(trim(regexp_replace(trim(total_amount), '[$,]', '', 'g')) AS DOUBLE),
       coalesce(CASE WHEN regexp_matches(pd, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(pd, '%Y-%m-%d')::DATE END,
                CASE WHEN regexp_matches(pd, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(pd, '%d/%m/%Y')::DATE END,
                CASE WHEN regexp_matches(pd, '^\d{4}/\d{2}/\d{2} \d{2}:\d{2}$') THEN try_strptime(substring(pd, 1, 10), '%Y/%m/%d')::DATE END),
       CASE lower(trim(sales_channel)) WHEN 'store' THEN 'in-store' WHEN 'web' THEN 'online' WHEN 'app' THEN 'mobile-app'
            WHEN 'collect' THEN 'click-and-collect' END,
       CASE lower(trim(payment_type)) WHEN 'card' THEN 'card' WHEN 'cash' THEN 'cash' WHEN 'wallet' THEN 'digital-wallet'
            WHEN 'points' THEN 'loyalty-points' END,
       promo_code
FROM p
