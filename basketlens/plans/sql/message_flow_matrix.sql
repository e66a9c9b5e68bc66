-- Message counts for every sender and receiver pair.
WITH m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS rn FROM team_messages) WHERE rn = 1),
s AS (SELECT DISTINCT from_agent FROM m), r AS (SELECT DISTINCT to_agent FROM m WHERE to_agent IS NOT NULL),
c AS (SELECT from_agent, to_agent, count(*) AS n FROM m WHERE to_agent IS NOT NULL GROUP BY ALL)
SELECT s.from_agent, r.to_agent, coalesce(c.n, 0) AS n FROM s CROSS JOIN r
LEFT JOIN c ON s.from_agent = c.from_agent AND r.to_agent = c.to_agent
