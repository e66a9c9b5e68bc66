-- All-shopper feature matrix with the customer text signals, missing numbers as 0.
WITH mall AS (WITH cur AS (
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
FROM sh s LEFT JOIN b ON s.customer_id = b.customer_id),
tf AS (WITH pr AS (WITH b AS (
  SELECT trim(x, E' \t\n\r') AS block
  FROM feed_files, unnest(string_split_regex(replace(body, E'\r\n', E'\n'), '(?m)^---[ \t]*$')) AS t(x)
  WHERE feed = 'reviews'),
h AS (SELECT block,
        regexp_extract(block, 'REVIEW \[(R\d+)\][^\n]*?CUSTOMER:[ \t]*(C\d+)[^\n]*?PRODUCT:[ \t]*(P\d+)[^\n]*?DATE:[ \t]*([^\s|]*)[^\n]*?RATING:[ \t]*(\d+)',
                       ['review_id', 'customer_id', 'product_id', 'date', 'rating']) AS m
      FROM b WHERE block <> ''),
r AS (SELECT m.review_id, m.customer_id, m.product_id,
             CASE WHEN regexp_matches(m.date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(m.date, '%Y-%m-%d')::DATE END AS date,
             try_cast(m.rating AS INTEGER) AS rating,
             array_to_string(list_filter(string_split(block, E'\n'), lambda l: NOT regexp_matches(l, 'REVIEW \[R\d+\]')), ' ') AS t
      FROM h WHERE m.review_id <> '')
SELECT DISTINCT review_id, customer_id, product_id, date, rating,
       CASE WHEN starts_with(t, '"') AND ends_with(t, '"') AND length(t) >= 2 THEN substring(t, 2, length(t) - 2) ELSE t END AS review_text
FROM r), pc AS (WITH b AS (
  SELECT trim(x, E' \t\n\r') AS block
  FROM feed_files, unnest(string_split_regex(replace(body, E'\r\n', E'\n'), '(?m)^---[ \t]*$')) AS t(x)
  WHERE feed = 'calls'),
h AS (SELECT block,
        regexp_extract(block, 'CALL \[(T\d+)\][^\n]*?DATE:[ \t]*([^\s|]*)[^\n]*?AGENT:[ \t]*([^\s|]+)[^\n]*?CUSTOMER:[ \t]*(C\d+)',
                       ['call_id', 'date', 'agent', 'customer_id']) AS m
      FROM b WHERE block <> '')
SELECT DISTINCT m.call_id,
       CASE WHEN regexp_matches(m.date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(m.date, '%Y-%m-%d')::DATE END AS date,
       m.agent, m.customer_id,
       regexp_extract(block, 'PRODUCT REFERENCED:[ \t]*(P\d+)', 1) AS product_id,
       CASE WHEN contains(block, 'RESOLUTION:') THEN trim(regexp_extract(block, 'RESOLUTION:[ \t]*([^\n]*)', 1)) END AS resolution,
       coalesce(nullif(upper(regexp_extract(block, 'SENTIMENT:[ \t]*(\w+)', 1)), ''), 'UNKNOWN') AS sentiment
FROM h WHERE m.call_id <> ''), pe AS (WITH b AS (
  SELECT trim(x, E' \t\n\r') AS block
  FROM feed_files, unnest(string_split_regex(replace(body, E'\r\n', E'\n'), '(?m)^===[ \t]*$')) AS t(x)
  WHERE feed = 'emails'),
h AS (SELECT block,
        regexp_extract(block, 'EMAIL \[(E\d+)\][^\n]*?DATE:[ \t]*([^\s|]*)[^\n]*?CUSTOMER:[ \t]*(C\d+)[^\n]*?SUBJECT: ?([^\n]*)',
                       ['email_id', 'date', 'customer_id', 'subject']) AS m
      FROM b WHERE block <> '')
SELECT DISTINCT m.email_id,
       CASE WHEN regexp_matches(m.date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(m.date, '%Y-%m-%d')::DATE END AS date,
       m.customer_id, m.subject,
       regexp_extract(block, '(?m)^PRODUCT:[ \t]*(P\d+)', 1) AS product_id,
       coalesce(nullif(upper(regexp_extract(block, 'SENTIMENT_LABEL:[ \t]*(\w+)', 1)), ''), 'UNKNOWN') AS sentiment
FROM h WHERE m.email_id <> ''),
tk AS (SELECT *, list_transform(regexp_extract_all(review_text, '([A-Za-z]+)', 1), lambda t: lower(t)) AS tok FROM pr),
sc AS (SELECT *, len(list_filter(tok, lambda t: list_contains(['love','excellent','great','fantastic','outstanding','perfect','superb','amazing','brilliant','wonderful','happy','delighted','impressed','satisfied','recommend','reorder','fast','quality'], t))) AS pos,
              len(list_filter(tok, lambda t: list_contains(['disappointed','terrible','awful','poor','damaged','broke','unhappy','returned','worst','bad','horrible','angry','issue','problem','complaint','delay','missing','refund','wrong','off'], t))) AS neg FROM tk),
se AS (SELECT *, CASE WHEN pos + neg = 0 THEN 0.0 ELSE (pos - neg) / (pos + neg) END AS sent_score FROM sc),
en AS (SELECT *, CASE WHEN sent_score > 0.1 THEN 'POSITIVE' WHEN sent_score < -0.1 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS sentiment,
              list_has_any(tok, ['drink','tea','coffee','juice','bottle','water','flavour','taste','refreshing'])::INT AS kw_beverages,
              list_has_any(tok, ['crisps','biscuit','chocolate','snack','sweet','crispy','crunch','pack'])::INT AS kw_snacks,
              list_has_any(tok, ['milk','cheese','yogurt','cream','fresh','butter','dairy'])::INT AS kw_dairy,
              list_has_any(tok, ['fruit','vegetable','fresh','organic','salad','ripe','juicy'])::INT AS kw_produce,
              list_has_any(tok, ['clean','spray','soap','wash','product','easy','effective','smell'])::INT AS kw_household
       FROM se),
u AS (SELECT customer_id, 'review' AS kind, sent_score, sentiment = 'NEGATIVE' AS neg FROM en
      UNION ALL SELECT customer_id, 'call', NULL, sentiment = 'NEGATIVE' FROM pc
      UNION ALL SELECT customer_id, 'email', NULL, sentiment = 'NEGATIVE' FROM pe),
a AS (SELECT customer_id, count(*) FILTER (WHERE kind = 'review') AS n_reviews,
             coalesce(avg(sent_score) FILTER (WHERE kind = 'review'), 0.0) AS avg_review_sentiment,
             CASE WHEN count(*) FILTER (WHERE kind = 'review') > 0
                  THEN count(*) FILTER (WHERE kind = 'review' AND neg) / count(*) FILTER (WHERE kind = 'review') ELSE 0.0 END AS pct_negative_reviews,
             count(*) FILTER (WHERE kind = 'call') AS n_support_calls,
             count(*) FILTER (WHERE kind = 'call' AND neg) AS n_negative_calls,
             count(*) FILTER (WHERE kind = 'email') AS n_support_emails,
             count(*) FILTER (WHERE kind = 'email' AND neg) AS n_negative_emails
      FROM u GROUP BY customer_id)
SELECT customer_id, n_reviews, avg_review_sentiment, pct_negative_reviews, n_support_calls, n_negative_calls,
       n_support_emails, n_negative_emails, n_reviews + n_support_calls + n_support_emails AS total_interactions,
       0.5 * avg_review_sentiment - 0.3 * pct_negative_reviews
       - 0.2 * CASE WHEN n_support_calls > 0 THEN n_negative_calls / n_support_calls ELSE 0.0 END AS satisfaction_score
FROM a)
SELECT m.customer_id, m.recency_days, m.frequency, m.monetary, m.clv_score, m.promo_sensitivity_score,
       coalesce(m.age, 0) AS age, coalesce(m.loyalty_score, 0) AS loyalty_score,
       coalesce(t.avg_review_sentiment, 0) AS avg_review_sentiment, coalesce(t.satisfaction_score, 0) AS satisfaction_score,
       coalesce(t.n_reviews, 0) AS n_reviews, coalesce(t.pct_negative_reviews, 0) AS pct_negative_reviews,
       coalesce(t.n_support_calls, 0) AS n_support_calls, coalesce(t.n_support_emails, 0) AS n_support_emails,
       coalesce(t.total_interactions, 0) AS total_interactions
FROM mall m LEFT JOIN tf t ON m.customer_id = t.customer_id
