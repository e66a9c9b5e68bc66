-- Active-customer feature matrix.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1),
p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY promo_id ORDER BY published_at DESC) AS rn
    FROM promo_offers) WHERE rn = 1),
ex AS (
  SELECT DISTINCT promo_id, trim(pid) AS product_id, discount_value / 100.0 AS discount_pct,
         CASE WHEN regexp_matches(trim(start_date), '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(trim(start_date), '%Y-%m-%d')::DATE END AS start_date,
         CASE WHEN regexp_matches(trim(end_date), '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(trim(end_date), '%Y-%m-%d')::DATE END AS end_date,
         published_at
  FROM p, unnest(eligible_products) AS t(pid)
  WHERE pid IS NOT NULL AND trim(pid) <> ''),
k AS (SELECT * FROM cur WHERE customer_id IS NOT NULL),
snap AS (SELECT max(date) AS d FROM k),
r AS (SELECT customer_id, CAST(date_diff('day', max(date), (SELECT d FROM snap)) AS INTEGER) AS recency_days,
             count(*) AS frequency, sum(amount) AS monetary, sum(amount) / count(*) AS avg_order_value,
             avg(amount) AS avg_basket, count(DISTINCT date) AS n_purchase_days
      FROM k GROUP BY customer_id),
w AS (SELECT *, avg_order_value * frequency *
             ln(1 + frequency / (CASE WHEN recency_days = 0 THEN 1 ELSE recency_days END)) AS raw FROM r),
clv AS (SELECT *, (raw - (SELECT min(raw) FROM w)) / ((SELECT max(raw) FROM w) - (SELECT min(raw) FROM w) + 1e-9) AS clv_score FROM w),
l AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY published_at DESC, promo_id DESC) AS rn
        FROM ex) WHERE rn = 1),
pj AS (SELECT k.customer_id, l.promo_id FROM k LEFT JOIN l
       ON k.product_id = l.product_id AND k.date >= l.start_date AND k.date <= l.end_date),
pr AS (SELECT customer_id, count(promo_id) AS promo_purchases, count(*) AS total_purchases,
              count(promo_id) / count(*) AS promo_sensitivity_score FROM pj GROUP BY customer_id),
cj AS (SELECT k.customer_id, k.amount, lower(trim(c.category)) AS cat FROM k LEFT JOIN catalogue c ON k.product_id = c.product_id),
sp AS (SELECT customer_id,
        coalesce(sum(amount) FILTER (WHERE cat = 'beverages'), 0) AS spend_beverages,
        coalesce(sum(amount) FILTER (WHERE cat = 'snacks'), 0) AS spend_snacks,
        coalesce(sum(amount) FILTER (WHERE cat = 'dairy'), 0) AS spend_dairy,
        coalesce(sum(amount) FILTER (WHERE cat = 'produce'), 0) AS spend_produce,
        coalesce(sum(amount) FILTER (WHERE cat = 'household'), 0) AS spend_household
      FROM cj GROUP BY customer_id),
sh AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM shoppers)
       WHERE rn = 1),
rg AS (SELECT region, CAST(dense_rank() OVER (ORDER BY region) - 1 AS INTEGER) AS code
       FROM (SELECT DISTINCT lower(trim(region)) AS region FROM shoppers WHERE region IS NOT NULL)),
cu AS (SELECT sh.customer_id, sh.age, CASE WHEN sh.region IS NULL THEN -1 ELSE rg.code END AS region_code
       FROM sh LEFT JOIN rg ON lower(trim(sh.region)) = rg.region)
SELECT clv.customer_id, coalesce(recency_days, 0) AS recency_days, frequency, coalesce(monetary, 0) AS monetary,
       coalesce(avg_order_value, 0) AS avg_order_value, coalesce(clv_score, 0) AS clv_score,
       coalesce(promo_purchases, 0) AS promo_purchases, coalesce(total_purchases, 0) AS total_purchases,
       coalesce(promo_sensitivity_score, 0) AS promo_sensitivity_score, coalesce(avg_basket, 0) AS avg_basket,
       n_purchase_days, coalesce(age, 0) AS age, coalesce(region_code, 0) AS region_code,
       spend_beverages, spend_snacks, spend_dairy, spend_produce, spend_household
FROM clv LEFT JOIN pr USING (customer_id) LEFT JOIN cu USING (customer_id) LEFT JOIN sp USING (customer_id)
