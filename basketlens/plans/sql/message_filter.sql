-- Messages of the given agents, types and phases.
WITH m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id) AS rn FROM team_messages) WHERE rn = 1)
SELECT msg_id, ts, from_agent, to_agent, msg_type, phase FROM m
WHERE (from_agent IN ('eng_1', 'sci_1') OR to_agent IN ('eng_1', 'sci_1'))
  AND msg_type IN ('task', 'review_request') AND phase IN ('features', 'modelling')
