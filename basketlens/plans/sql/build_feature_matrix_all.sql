-- All-shopper feature matrix.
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
sh AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn FROM shoppers)
       WHERE rn = 1),
pm AS (SELECT c.transaction_id, count(e.promo_id) AS n FROM cur c LEFT JOIN ex e
       ON c.product_id = e.product_id AND c.date >= e.start_date AND c.date <= e.end_date
       WHERE c.customer_id IS NOT NULL GROUP BY c.transaction_id),
j AS (SELECT c.customer_id, c.date, c.amount, lower(trim(c.channel)) AS ch, lower(trim(k.category)) AS cat, pm.n
      FROM cur c JOIN pm USING (transaction_id) LEFT JOIN catalogue k ON c.product_id = k.product_id),
a AS (SELECT customer_id,
        CAST(date_diff('day', max(date), DATE '2024-01-01') AS INTEGER) AS recency_days,
        count(*) AS frequency, sum(amount) AS monetary, avg(amount) AS avg_order_value, max(amount) AS max_basket_size,
        sum(n) / sum(greatest(n, 1)) AS promo_sensitivity_score,
        coalesce(sum(amount) FILTER (WHERE cat = 'beverages'), 0) AS sb,
        coalesce(sum(amount) FILTER (WHERE cat = 'snacks'), 0) AS ss,
        coalesce(sum(amount) FILTER (WHERE cat = 'dairy'), 0) AS sd,
        coalesce(sum(amount) FILTER (WHERE cat = 'produce'), 0) AS sp,
        coalesce(sum(amount) FILTER (WHERE cat = 'household'), 0) AS sh,
        count(*) FILTER (WHERE ch = 'in-store') AS channel_in_store,
        count(*) FILTER (WHERE ch = 'online') AS channel_online,
        count(*) FILTER (WHERE ch = 'mobile-app') AS channel_mobile_app,
        count(*) FILTER (WHERE ch = 'click-and-collect') AS channel_click_and_collect
      FROM j GROUP BY customer_id),
b AS (SELECT *, sb + ss + sd + sp + sh AS tot FROM a)
SELECT s.customer_id, s.region, s.age, s.loyalty_tier, s.income_bracket,
       coalesce(b.recency_days, 0) AS recency_days, coalesce(b.frequency, 0) AS frequency,
       coalesce(b.monetary, 0) AS monetary, coalesce(b.avg_order_value, 0) AS avg_order_value,
       coalesce(b.max_basket_size, 0) AS max_basket_size,
       coalesce(b.frequency * b.avg_order_value / 100.0, 0) AS clv_score,
       coalesce(b.promo_sensitivity_score, 0) AS promo_sensitivity_score,
       coalesce(b.sb / (b.tot + 1e-9), 0) AS spend_pct_beverages, coalesce(b.ss / (b.tot + 1e-9), 0) AS spend_pct_snacks,
       coalesce(b.sd / (b.tot + 1e-9), 0) AS spend_pct_dairy, coalesce(b.sp / (b.tot + 1e-9), 0) AS spend_pct_produce,
       coalesce(b.sh / (b.tot + 1e-9), 0) AS spend_pct_household,
       coalesce(b.channel_in_store, 0) AS channel_in_store, coalesce(b.channel_online, 0) AS channel_online,
       coalesce(b.channel_mobile_app, 0) AS channel_mobile_app,
       coalesce(b.channel_click_and_collect, 0) AS channel_click_and_collect,
       CASE s.loyalty_tier WHEN 'bronze' THEN 1 WHEN 'silver' THEN 2 WHEN 'gold' THEN 3 WHEN 'platinum' THEN 4 END AS loyalty_score
FROM sh s LEFT JOIN b ON s.customer_id = b.customer_id
