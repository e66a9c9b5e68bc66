-- Newest 40 messages per phase channel and newest 50 overall.
WITH m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS rn FROM team_messages) WHERE rn = 1),
f AS (SELECT *, coalesce(phase, 'general') AS feed FROM m),
p AS (SELECT feed, msg_id, ts, from_agent,
             CAST(row_number() OVER (PARTITION BY feed ORDER BY ts DESC, msg_id DESC) AS INTEGER) AS position,
             count(*) OVER (PARTITION BY feed) AS n_in_feed FROM f),
a AS (SELECT 'all' AS feed, msg_id, ts, from_agent,
             CAST(row_number() OVER (ORDER BY ts DESC, msg_id DESC) AS INTEGER) AS position,
             count(*) OVER () AS n_in_feed FROM f)
SELECT * FROM p WHERE position <= 40 UNION ALL SELECT * FROM a WHERE position <= 50
