-- The 20 newest parseable audit events.
WITH e AS (SELECT line_id, json_extract_string(line, '$.event') AS event, json_extract_string(line, '$.ts') AS ts,
             json_extract_string(line, '$.type') AS type, json_extract_string(line, '$.detail') AS detail,
             json_extract_string(line, '$.source') AS source
      FROM audit_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT line_id, event, try_cast(ts AS TIMESTAMPTZ) AS ts,
       CAST(row_number() OVER (ORDER BY line_id DESC) AS INTEGER) AS position
FROM e QUALIFY position <= 20
