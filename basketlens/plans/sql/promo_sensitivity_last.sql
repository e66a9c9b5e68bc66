-- Promotion share of purchases under the latest promotion of each product.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
    FROM purchases) WHERE rn = 1), p AS (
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
l AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY published_at DESC, promo_id DESC) AS rn
        FROM ex) WHERE rn = 1),
j AS (SELECT c.customer_id, l.promo_id FROM cur c LEFT JOIN l
      ON c.product_id = l.product_id AND c.date >= l.start_date AND c.date <= l.end_date
      WHERE c.customer_id IS NOT NULL)
SELECT customer_id, count(promo_id) AS promo_purchases, count(*) AS total_purchases,
       count(promo_id) / count(*) AS promo_sensitivity_score
FROM j GROUP BY customer_id
