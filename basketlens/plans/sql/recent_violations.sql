-- The 20 latest security violations, oldest first.
WITH e AS (SELECT line_id, json_extract_string(line, '$.event') AS event, json_extract_string(line, '$.ts') AS ts,
             json_extract_string(line, '$.type') AS type, json_extract_string(line, '$.detail') AS detail,
             json_extract_string(line, '$.source') AS source
      FROM audit_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
v AS (SELECT * FROM e WHERE event = 'SECURITY_VIOLATION' ORDER BY line_id DESC LIMIT 20)
SELECT line_id, try_cast(ts AS TIMESTAMPTZ) AS ts, type, substring(detail, 1, 500) AS detail, source,
       CAST(row_number() OVER (ORDER BY line_id) AS INTEGER) AS position
FROM v
