-- Review approval rate per phase and overall.
WITH t AS (SELECT phase, starts_with(upper(trim(verdict)), 'APPROVED') AS ok FROM work_reviews),
g AS (SELECT phase, ok FROM t UNION ALL SELECT 'ALL', ok FROM t)
SELECT phase, count(*) AS n_reviews, count(*) FILTER (WHERE ok) AS n_approved,
       count(*) FILTER (WHERE ok) / count(*) AS approval_rate, count(*) FILTER (WHERE ok) = count(*) AS all_approved
FROM g GROUP BY phase
