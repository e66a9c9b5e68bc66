-- Artefacts in production per phase of their latest promotion.
WITH p AS (SELECT DISTINCT r.release_id, r.ts, r.phase, r.final_approver, a AS artifact
       FROM release_log r, unnest(r.promoted) AS t(a) WHERE a IS NOT NULL),
l AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY artifact ORDER BY ts DESC, release_id DESC) = 1)
SELECT phase, count(*) AS n_artifacts, list_sort(list(artifact)) AS artifacts FROM l GROUP BY phase
