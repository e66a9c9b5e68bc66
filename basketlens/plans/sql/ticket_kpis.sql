-- Ticket counts and completion per phase and overall.
WITH t AS (SELECT phase, lower(trim(status)) AS s FROM team_tickets),
g AS (SELECT phase, s FROM t UNION ALL SELECT 'ALL', s FROM t)
SELECT phase, count(*) AS total, count(*) FILTER (WHERE s = 'done') AS done,
       count(*) FILTER (WHERE s = 'open') AS open, count(*) FILTER (WHERE s = 'in_progress') AS in_progress,
       count(*) FILTER (WHERE s IS NULL OR s NOT IN ('done', 'open', 'in_progress')) AS other,
       100.0 * count(*) FILTER (WHERE s = 'done') / count(*) AS completion_pct
FROM g GROUP BY phase
