"""Team-log and audit jobs over the raw tables of a data folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.config import state_path
from basketlens.operators import teamlog as tl
from basketlens.sources.tables import RawTables


def message_filter(spark: SparkSession, data_dir: str, agents=("eng_1", "sci_1"),
                   types=("task", "review_request"), phases=("features", "modelling")) -> DataFrame:
    return tl.message_filter(RawTables(spark, data_dir).team_messages, agents, types, phases)


def message_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.message_flow_matrix(RawTables(spark, data_dir).team_messages)


def message_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.message_volume_by_type(RawTables(spark, data_dir).team_messages)


def busiest_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.busiest_agents(RawTables(spark, data_dir).team_messages)


def message_pages(spark: SparkSession, data_dir: str, page: int = 2, page_size: int = 30) -> DataFrame:
    return tl.message_pages(RawTables(spark, data_dir).team_messages, page, page_size)


def actions_per_agent_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.actions_per_agent_phase(RawTables(spark, data_dir).team_messages)


def channel_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.channel_feed(RawTables(spark, data_dir).team_messages)


def ticket_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.ticket_kpis(RawTables(spark, data_dir).team_tickets)


def review_approval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.review_approval_stats(RawTables(spark, data_dir).work_reviews)


def findings_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.findings_by_severity(RawTables(spark, data_dir).work_reviews)


def prod_artifacts_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.prod_artifacts_by_phase(RawTables(spark, data_dir).release_log)


def reviews_per_release(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return tl.reviews_per_release(t.release_log, t.work_reviews)


def recent_audit_events(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return tl.recent_audit_events(RawTables(spark, data_dir).audit_lines, n)


def recent_violations(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return tl.recent_violations(RawTables(spark, data_dir).audit_lines, n)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def register_versions(spark: SparkSession, releases: DataFrame, registry_dir: str) -> DataFrame:
    """Append versions not yet in the registry table and summarise it.

    Rows already registered are left untouched and only new (artefact,
    release) pairs are appended; numbers are given on reading.
    """
    versions = tl.artifact_versions(releases)
    existing = _read_or_none(spark, registry_dir)
    if existing is not None:
        versions = versions.join(existing.select("artifact", "release_id"), ["artifact", "release_id"], "left_anti")
    versions.write.mode("append").parquet(registry_dir)
    return tl.version_summary(spark.read.parquet(registry_dir))


def model_version_registry(spark: SparkSession, data_dir: str, registry_dir: str | None = None) -> DataFrame:
    registry_dir = registry_dir or state_path(spark, data_dir, "version_registry")
    return register_versions(spark, RawTables(spark, data_dir).release_log, registry_dir)


def promote_artifacts(spark: SparkSession, decisions: DataFrame, dev_dir: str, prod_dir: str,
                      log_dir: str, approver: str = "release_gate") -> DataFrame:
    """Copy approved artefacts from dev to prod and append one promotion record.

    Only artefacts whose decision says promote are copied, and only those
    present in the dev folder; the record lists what was promoted, when and
    by whom.  The decision rows (one per artefact) are the only data that
    reach the driver.
    """
    approved = [r["artifact"] for r in decisions.filter("promote").select("artifact").collect()]
    copied = []
    for name in approved:
        src = _read_or_none(spark, os.path.join(dev_dir, name))
        if src is None:
            continue
        src.write.mode("overwrite").parquet(os.path.join(prod_dir, name))
        copied.append(name)
    record = spark.createDataFrame(
        [(approver, "dev", "prod", approved, copied)],
        "final_approver string, env_from string, env_to string, artifacts array<string>, promoted array<string>")
    record.withColumn("ts", F.current_timestamp()).write.mode("append").json(log_dir)
    return decisions


def promote_artifacts_to_prod(spark: SparkSession, data_dir: str, env_dir: str | None = None) -> DataFrame:
    """Release gate over the review and release logs, promoting what passes."""
    t = RawTables(spark, data_dir)
    decisions = tl.promotion_decisions(t.work_reviews, t.release_log)
    env_dir = env_dir or state_path(spark, data_dir, "environments")
    return promote_artifacts(spark, decisions, os.path.join(env_dir, "dev"), os.path.join(env_dir, "prod"),
                             os.path.join(env_dir, "promotions"))


def status_progress(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    t = RawTables(spark, data_dir)
    return tl.status_progress(t.team_tickets, t.team_messages, n)
