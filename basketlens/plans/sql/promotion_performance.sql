WITH current_rows AS (
  SELECT * FROM purchases
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
),
revisions AS (
  SELECT *, try_cast(start_date AS DATE) AS first_day, try_cast(end_date AS DATE) AS last_day_of
  FROM promo_offers
  QUALIFY row_number() OVER (PARTITION BY promo_id ORDER BY published_at DESC) = 1
),
products AS (
  SELECT DISTINCT promo_id, trim(p) AS product_id, first_day, last_day_of
  FROM (SELECT promo_id, unnest(eligible_products) AS p, first_day, last_day_of FROM revisions)
  WHERE trim(p) <> '' AND first_day <= last_day_of
),
sales AS (
  SELECT o.promo_id, any_value(first_day) AS first_day, any_value(last_day_of) AS last_day_of,
    coalesce(sum(amount) FILTER (date BETWEEN first_day AND last_day_of), 0) AS promo_revenue,
    coalesce(sum(amount) FILTER (date BETWEEN first_day - 28 AND first_day - 1), 0) AS before
  FROM products o LEFT JOIN current_rows USING (product_id) GROUP BY o.promo_id
),
used AS (
  SELECT upper(trim(promo_code_applied)) AS promo_id, count(DISTINCT basket_id) AS redemptions FROM current_rows GROUP BY 1
),
measured AS (
  SELECT promo_id, CAST(last_day_of - first_day + 1 AS INTEGER) AS days, promo_revenue,
    before * (last_day_of - first_day + 1) / 28 AS baseline_revenue FROM sales
),
lifted AS (
  SELECT *, CASE WHEN baseline_revenue > 0 THEN 100 * (promo_revenue - baseline_revenue) / baseline_revenue END AS lift_pct
  FROM measured
)
SELECT promo_id, days, promo_revenue, baseline_revenue, lift_pct, lift_pct >= 15 AS meets_target,
  coalesce(redemptions, 0) AS redemptions
FROM lifted LEFT JOIN used USING (promo_id)
