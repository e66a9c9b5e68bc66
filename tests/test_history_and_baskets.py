"""Jobs on history, baskets, promotions and retention: SQL comparison, laws, and rows made up to break them."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from basketlens.operators import history as hx
from basketlens.plans import baskets, history, sql_text
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("module, name", [(history, "customer_history_snapshots"), (baskets, "products_bought_together"),
                                          (baskets, "promotion_performance"), (baskets, "retention_cohorts"),
                                          (baskets, "quarantine_bad_purchases")])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, module, name):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(module, name)(spark, data_dir), duck(data_dir, sql_text(name)), rel=1e-7)


def purchase(number, day, arrived, customer="C1", amount=10.0, **others):
    """A made-up version of a purchase."""
    row = {"transaction_id": f"T{number}", "basket_id": number, "customer_id": customer, "product_id": "P1", "quantity": 1,
           "amount": amount, "date": dt.date.fromisoformat(day), "ingested_at": dt.datetime.fromisoformat(arrived)}
    return {**row, **others}


def test_churn_forecast_ranks_customers(spark, sf001):
    scored = history.churn_forecast(spark, sf001)
    means = {r.churned: r.p for r in scored.groupBy("churned").agg(F.avg("churn_probability").alias("p")).collect()}
    assert means[True] > means[False]
    assert scored.filter("churn_probability is null or churn_probability not between 0 and 1").count() == 0
    about = json.loads(spark.read.text(history.churn_model_path(spark, sf001)).first()[0])
    assert about["roc_area"] > 0.5
    known = hx.customer_history(spark.read.parquet(f"{sf001}/purchases.parquet"), [dt.date(2023, 9, 30)])
    assert scored.count() == known.count() == scored.select("customer_id").distinct().count()


def test_later_rows_change_no_churn_probability(spark, sf001, tmp_path):
    purchases = spark.read.parquet(f"{sf001}/purchases.parquet")
    purchases.filter("ingested_at < '2023-10-01'").write.parquet(str(tmp_path / "purchases.parquet"))
    both = [{r.customer_id: r.churn_probability for r in history.churn_forecast(spark, d).collect()} for d in (sf001, str(tmp_path))]
    assert both[0].keys() == both[1].keys() and all(abs(both[0][c] - both[1][c]) < 1e-7 for c in both[0])


def test_segment_moves_add_up(spark, sf001):
    moves = history.monthly_segment_migration(spark, sf001).collect()
    known = hx.customer_history(spark.read.parquet(f"{sf001}/purchases.parquet")).select("customer_id", "snapshot_date")
    ids = {}
    for r in known.collect():
        ids.setdefault(r.snapshot_date, set()).add(r.customer_id)
    for before, month in zip(hx.MONTH_ENDS[5:], hx.MONTH_ENDS[6:]):
        rows = [r for r in moves if r.month_end == month]
        total = sum(r.customers for r in rows)
        stayed = sum(r.customers for r in rows if r.from_cluster == r.to_cluster)
        assert total == len(ids[before] & ids[month])
        assert all(abs(r.stability_pct - 100 * stayed / total) < 1e-9 and r.stable == (100 * stayed / total > 80) for r in rows)
    assert {r.from_cluster for r in moves} | {r.to_cluster for r in moves} <= set(range(5))
