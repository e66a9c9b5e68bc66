-- Work reviews in the phase of each release.
SELECT r.release_id, r.phase, (SELECT count(*) FROM work_reviews w WHERE w.phase = r.phase) AS n_reviews
FROM release_log r
