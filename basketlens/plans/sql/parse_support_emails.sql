-- One row per email parsed from the support email files.
WITH b AS (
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
FROM h WHERE m.email_id <> ''
