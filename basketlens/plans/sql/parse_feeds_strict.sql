-- Complete, well-labelled records of all three feeds.
WITH rb AS (
  SELECT trim(x, E' \t\n\r') AS block
  FROM feed_files, unnest(string_split_regex(replace(body, E'\r\n', E'\n'), '(?m)^---[ \t]*$')) AS t(x)
  WHERE feed = 'reviews'),
r AS (SELECT regexp_extract(block, 'REVIEW \[(R\d+)\][^\n]*?CUSTOMER:[ \t]*(C\d+)[^\n]*?PRODUCT:[ \t]*(P\d+)[^\n]*?DATE:[ \t]*([^\s|]*)[^\n]*?RATING:[ \t]*(\d+)',
                             ['id', 'customer_id', 'product_id', 'date', 'rating']) AS m, block
      FROM rb WHERE block <> ''),
cb AS (
  SELECT trim(x, E' \t\n\r') AS block
  FROM feed_files, unnest(string_split_regex(replace(body, E'\r\n', E'\n'), '(?m)^---[ \t]*$')) AS t(x)
  WHERE feed = 'calls'),
c AS (SELECT regexp_extract(block, 'CALL \[(T\d+)\][^\n]*?DATE:[ \t]*([^\s|]*)[^\n]*?AGENT:[ \t]*([^\s|]+)[^\n]*?CUSTOMER:[ \t]*(C\d+)',
                             ['id', 'date', 'agent', 'customer_id']) AS m,
             regexp_extract(block, 'PRODUCT REFERENCED:[ \t]*(P\d+)', 1) AS product_id,
             regexp_extract(block, 'SENTIMENT:[ \t]*(\w+)', 1) AS s
      FROM cb WHERE block <> ''),
eb AS (
  SELECT trim(x, E' \t\n\r') AS block
  FROM feed_files, unnest(string_split_regex(replace(body, E'\r\n', E'\n'), '(?m)^===[ \t]*$')) AS t(x)
  WHERE feed = 'emails'),
e AS (SELECT regexp_extract(block, 'EMAIL \[(E\d+)\][^\n]*?DATE:[ \t]*([^\s|]*)[^\n]*?CUSTOMER:[ \t]*(C\d+)[^\n]*?SUBJECT: ?([^\n]*)',
                             ['id', 'date', 'customer_id', 'subject']) AS m,
             regexp_extract(block, '(?m)^PRODUCT:[ \t]*(P\d+)', 1) AS product_id,
             regexp_extract(block, 'SENTIMENT_LABEL:[ \t]*(\w+)', 1) AS s
      FROM eb WHERE block <> '')
SELECT DISTINCT 'reviews' AS feed, m.id AS record_id, m.customer_id, m.product_id,
       CASE WHEN regexp_matches(m.date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(m.date, '%Y-%m-%d')::DATE END AS date,
       try_cast(m.rating AS INTEGER) AS rating, NULL::VARCHAR AS sentiment
FROM r WHERE m.id <> '' AND list_bool_or(list_transform(string_split(block, E'\n'), lambda l: regexp_matches(l, '^"(.+?)"')))
UNION ALL
SELECT DISTINCT 'calls', m.id, m.customer_id, product_id,
       CASE WHEN regexp_matches(m.date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(m.date, '%Y-%m-%d')::DATE END,
       NULL::INTEGER, s
FROM c WHERE m.id <> '' AND product_id <> '' AND s IN ('POSITIVE', 'NEUTRAL', 'NEGATIVE')
UNION ALL
SELECT DISTINCT 'emails', m.id, m.customer_id, product_id,
       CASE WHEN regexp_matches(m.date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(m.date, '%Y-%m-%d')::DATE END,
       NULL::INTEGER, s
FROM e WHERE m.id <> '' AND product_id <> '' AND s IN ('POSITIVE', 'NEUTRAL', 'NEGATIVE')
