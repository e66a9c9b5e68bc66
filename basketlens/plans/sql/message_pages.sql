-- Second page of 30 messages, newest first.
WITH m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS rn FROM team_messages) WHERE rn = 1),
o AS (SELECT msg_id, ts, from_agent, to_agent, msg_type, content,
             row_number() OVER (ORDER BY ts DESC, msg_id DESC) AS position FROM m)
SELECT * FROM o WHERE position BETWEEN 31 AND 60
