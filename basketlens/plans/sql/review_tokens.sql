-- Review tokens without stop words, with positions.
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
FROM r),
k AS (SELECT review_id, list_filter(list_transform(regexp_extract_all(review_text, '([A-Za-z]+)', 1), lambda t: lower(t)),
                                    lambda t: NOT list_contains(['the','a','an','is','it','in','to','and','of','for','my','i','me','this','that','with','was','at','on','not','but','have','as','be','by','we','are','has','will','can','its','very','so','up','do','if','all','or','had','from','our','their','they','would','could','should','been','also','just'], t)) AS tok FROM pr)
SELECT review_id, CAST(generate_subscripts(tok, 1) AS INTEGER) AS position, unnest(tok) AS token FROM k
