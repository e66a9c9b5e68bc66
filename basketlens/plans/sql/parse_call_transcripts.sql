-- One row per call parsed from the call transcript files.
WITH b AS (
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
FROM h WHERE m.call_id <> ''
