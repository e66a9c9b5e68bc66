-- Message volume per agent and per phase.
WITH m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS rn FROM team_messages) WHERE rn = 1)
SELECT 'agent' AS dimension, from_agent AS value, count(*) AS n FROM m GROUP BY from_agent
UNION ALL SELECT 'phase', phase, count(*) FROM m GROUP BY phase
