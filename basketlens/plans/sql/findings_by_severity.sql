-- Findings per review by severity.
SELECT review_id, CAST(coalesce(len(findings), 0) AS INTEGER) AS n_findings,
  CAST(coalesce(len(list_filter(findings, lambda x: lower(trim(x.severity)) = 'critical')), 0) AS INTEGER) AS n_critical,
  CAST(coalesce(len(list_filter(findings, lambda x: lower(trim(x.severity)) = 'major')), 0) AS INTEGER) AS n_major,
  CAST(coalesce(len(list_filter(findings, lambda x: lower(trim(x.severity)) = 'minor')), 0) AS INTEGER) AS n_minor,
  CAST(coalesce(len(list_filter(findings, lambda x: lower(trim(x.severity)) = 'info')), 0) AS INTEGER) AS n_info,
  CAST(coalesce(len(list_filter(findings, lambda x: coalesce(lower(trim(x.severity)) NOT IN ('critical', 'major', 'minor', 'info'), true))), 0) AS INTEGER) AS n_unknown
FROM work_reviews
