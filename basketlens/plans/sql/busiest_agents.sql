-- Top sender and top receiver.
WITH m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS rn FROM team_messages) WHERE rn = 1)
(SELECT 'sender' AS role, from_agent AS agent, count(*) AS n FROM m GROUP BY from_agent ORDER BY n DESC, agent LIMIT 1)
UNION ALL
(SELECT 'receiver', to_agent, count(*) AS n FROM m WHERE to_agent IS NOT NULL GROUP BY to_agent ORDER BY n DESC, to_agent LIMIT 1)
