-- Partner feed cast to the user schema; failures become null.
SELECT txn_ref, cust_no, item_code, try_cast(trim(qty) AS INTEGER) AS qty, try_cast(trim(unit_cost) AS DOUBLE) AS unit_cost,
       try_cast(trim(total_amount) AS DOUBLE) AS total_amount,
       CASE WHEN regexp_matches(trim(purchase_date), '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(trim(purchase_date), '%Y-%m-%d')::DATE END AS purchase_date,
       sales_channel, payment_type, promo_code
FROM partner_feed
