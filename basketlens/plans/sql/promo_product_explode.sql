-- One row per current promotion and eligible product.
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY promo_id ORDER BY published_at DESC) AS rn
    FROM promo_offers) WHERE rn = 1),
ex AS (
  SELECT DISTINCT promo_id, trim(pid) AS product_id, discount_value / 100.0 AS discount_pct,
         CASE WHEN regexp_matches(trim(start_date), '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(trim(start_date), '%Y-%m-%d')::DATE END AS start_date,
         CASE WHEN regexp_matches(trim(end_date), '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(trim(end_date), '%Y-%m-%d')::DATE END AS end_date,
         published_at
  FROM p, unnest(eligible_products) AS t(pid)
  WHERE pid IS NOT NULL AND trim(pid) <> '')
SELECT * FROM ex
