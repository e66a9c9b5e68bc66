-- Per product mentions, rating, sentiment, complaints and keyword prevalence.
WITH pr AS (WITH b AS (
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
FROM h WHERE m.call_id <> ''),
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
u AS (SELECT product_id, rating::DOUBLE AS rating, sent_score, sentiment = 'NEGATIVE' AS c,
             kw_beverages AS b, kw_snacks AS s, kw_dairy AS d, kw_produce AS p, kw_household AS h FROM en
      UNION ALL SELECT product_id, NULL, NULL, sentiment = 'NEGATIVE', NULL, NULL, NULL, NULL, NULL FROM pc)
SELECT product_id, count(*) AS n_mentions, coalesce(sum(rating), 0) / count(*) AS avg_rating,
       coalesce(sum(sent_score), 0) / count(*) AS avg_sentiment, count(*) FILTER (WHERE c) AS n_complaints,
       count(*) FILTER (WHERE c) / count(*) AS complaint_rate,
       coalesce(sum(b), 0) / count(*) AS kw_beverages, coalesce(sum(s), 0) / count(*) AS kw_snacks,
       coalesce(sum(d), 0) / count(*) AS kw_dairy, coalesce(sum(p), 0) / count(*) AS kw_produce,
       coalesce(sum(h), 0) / count(*) AS kw_household
FROM u WHERE product_id <> '' AND product_id IS NOT NULL GROUP BY product_id
