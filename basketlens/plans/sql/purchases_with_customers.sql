-- Current purchases with latest customer attributes and a promotion flag.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1),
s AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM shoppers)
      WHERE rn = 1)
SELECT c.transaction_id, c.customer_id, c.product_id, c.date, c.amount, c.channel,
       lower(trim(s.region)) AS region, s.age, s.loyalty_tier, s.income_bracket,
       CASE WHEN trim(c.promo_code_applied) <> '' THEN 1 ELSE 0 END AS is_promo
FROM cur c LEFT JOIN s ON c.customer_id = s.customer_id
