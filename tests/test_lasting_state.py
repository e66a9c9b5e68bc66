"""What jobs keep from one run to the next, and results that outlive a second run."""

import datetime as dt
import os

from basketlens.config import write_table
from basketlens.operators.purchases import purchases_with_customers
from basketlens.plans import sources, teamlog
from basketlens.plans.quality import customer_master_upsert
from basketlens.sources.tables import read_raw


def test_a_second_run_keeps_the_first_result(spark):
    first = write_table(spark.range(3), spark, "numbers")
    second = write_table(spark.range(5), spark, "numbers")
    assert (first.count(), second.count()) == (3, 5)


def test_late_release_takes_its_place(spark, tmp_path):
    schema = "release_id long, ts timestamp, final_approver string, phase string, promoted array<string>"
    early, late, last = [(i, dt.datetime(2024, 1, day), None, "release", ["model"]) for i, day in ((1, 1), (2, 5), (3, 9))]
    registry = str(tmp_path / "registry")
    teamlog.register_versions(spark, spark.createDataFrame([early, last], schema), registry).collect()
    row = teamlog.register_versions(spark, spark.createDataFrame([early, late, last], schema), registry).first()
    assert (row.versions, row.latest_version, row.latest_release_id) == (3, 3, 3)


def test_customer_master_is_the_same_after_a_second_run(spark, odd):
    first = {r.customer_id: r for r in customer_master_upsert(spark, odd).collect()}
    assert {r.customer_id: r for r in customer_master_upsert(spark, odd).collect()} == first


def test_audit_log_grows(spark, odd):
    from basketlens.config import state_path
    sources.audit_event_append(spark, odd).collect()
    log = state_path(spark, odd, "audit_log")
    before = spark.read.text(log).count()
    new = sources.audit_event_append(spark, odd).count()
    assert spark.read.text(log).count() == before + new
    assert before > read_raw(spark, odd, "audit_lines").count()
    staged = spark.read.json(log).filter("event = 'DATA_UPLOAD' and `table` = 'purchases'")
    assert staged.orderBy("ts", ascending=False).first()["size_mb"] > 0


def test_approved_artefact_is_copied(spark, tmp_path):
    spark.range(4).write.parquet(str(tmp_path / "dev" / "good"))
    decisions = spark.createDataFrame([("good", True), ("bad", False)], "artifact string, promote boolean")
    teamlog.promote_artifacts(spark, decisions, str(tmp_path / "dev"), str(tmp_path / "prod"), str(tmp_path / "log"))
    assert spark.read.parquet(str(tmp_path / "prod" / "good")).count() == 4
    assert os.listdir(tmp_path / "prod") == ["good"]


def test_purchases_of_a_hot_customer_are_split(spark, odd):
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1"}
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        purchases, shoppers = read_raw(spark, odd, "purchases"), read_raw(spark, odd, "shoppers")
        joined = purchases_with_customers(purchases.dropDuplicates(["transaction_id"]), shoppers)
        rows = joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
        assert len(rows) == purchases.select("transaction_id").distinct().count()
        assert all(r.region is None and r.age is None for r in rows if r.customer_id is None)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
