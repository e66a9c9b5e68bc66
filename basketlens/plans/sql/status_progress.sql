-- The eight newest team messages, each with tickets done, all tickets and the done percentage.
WITH m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS rn FROM team_messages) WHERE rn = 1),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE lower(trim(status)) = 'done') AS done FROM team_tickets)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, msg_id DESC) AS INTEGER) AS position, msg_id, ts, from_agent, msg_type, phase,
       (SELECT done FROM t) AS done, (SELECT total FROM t) AS total,
       CASE WHEN (SELECT total FROM t) > 0 THEN 100.0 * (SELECT done FROM t) / (SELECT total FROM t) ELSE 0.0 END AS done_pct
FROM m QUALIFY position <= 8
