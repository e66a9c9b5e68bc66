"""Team-log jobs agree with their SQL statement."""

import pytest

from basketlens.plans import sql_text
from basketlens.plans import teamlog as jobs
from tests.compare import assert_same_rows, duck

CASES = [
    "message_filter", "message_flow_matrix", "message_volume_by_type", "busiest_agents", "message_pages",
    "actions_per_agent_phase", "channel_feed", "ticket_kpis", "review_approval_stats", "findings_by_severity",
    "prod_artifacts_by_phase", "model_version_registry", "reviews_per_release", "promote_artifacts_to_prod",
    "recent_audit_events", "recent_violations", "status_progress",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(got, duck(data_dir, sql_text(name)))
