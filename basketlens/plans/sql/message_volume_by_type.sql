-- Messages per type.
WITH m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS rn FROM team_messages) WHERE rn = 1)
SELECT msg_type, count(*) AS n FROM m GROUP BY msg_type
