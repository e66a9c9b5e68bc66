-- Release gate: promote only artefacts whose dev reviews all approve.
WITH a AS (SELECT DISTINCT x AS artifact FROM release_log, unnest(artifacts) AS t(x) WHERE x IS NOT NULL),
d AS (SELECT artifact, count(*) AS n_reviews,
             count(*) FILTER (WHERE upper(trim(verdict)) IN ('APPROVED', 'APPROVED_WITH_COMMENTS')) AS n_approved
      FROM work_reviews WHERE env = 'dev' GROUP BY artifact)
SELECT a.artifact, coalesce(n_reviews, 0) AS n_reviews, coalesce(n_approved, 0) AS n_approved,
       coalesce(n_reviews, 0) > 0 AND n_approved = n_reviews AS promote
FROM a LEFT JOIN d USING (artifact)
