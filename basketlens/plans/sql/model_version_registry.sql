-- Version history of promoted artefacts.
WITH p AS (SELECT DISTINCT r.release_id, r.ts, r.phase, r.final_approver, a AS artifact
       FROM release_log r, unnest(r.promoted) AS t(a) WHERE a IS NOT NULL),
v AS (SELECT *, row_number() OVER (PARTITION BY artifact ORDER BY ts, release_id) AS version FROM p)
SELECT artifact, count(*) AS versions, max(version) AS latest_version,
       arg_max(release_id, version) AS latest_release_id, arg_max(ts, version) AS latest_ts,
       arg_max(final_approver, version) AS final_approver
FROM v GROUP BY artifact
