"""Physical-plan properties that keep the jobs cheap at scale."""

import contextlib
import io
import re

import numpy as np
from pyspark.sql import functions as F

from basketlens.operators import density as dn
from basketlens.operators import features as fx
from basketlens.operators.purchases import current_purchases
from basketlens.plans import segment
from basketlens.sources.tables import read_raw


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    plan = _plan(current_purchases(read_raw(spark, sf001, "purchases")))
    assert "WindowGroupLimit" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_feature_matrix_reads_purchases_once_with_pruned_columns(spark, sf001):
    t = {n: read_raw(spark, sf001, n) for n in ("purchases", "shoppers", "catalogue", "promo_offers")}
    plan = _plan(fx.feature_matrix_all(current_purchases(t["purchases"]), t["shoppers"], t["catalogue"],
                                       t["promo_offers"]))
    schemas = [l for l in plan.splitlines() if "ReadSchema" in l and "ingested_at" in l]
    assert len(schemas) == 1
    for unused in ("store_id", "payment_method", "basket_id", "unit_price"):
        assert unused not in schemas[0]
    assert len(re.findall(r"\) Exchange", plan)) <= 5


def test_active_matrix_aggregate_reads_purchases_once(spark, sf001):
    t = {n: read_raw(spark, sf001, n) for n in ("purchases", "shoppers", "catalogue", "promo_offers")}
    captured = []

    def stage(df):
        captured.append(_plan(df))
        return df

    fx.feature_matrix_active(current_purchases(t["purchases"]), t["shoppers"], t["catalogue"], t["promo_offers"],
                             stage=stage)
    assert len([l for l in captured[0].splitlines() if "ReadSchema" in l and "ingested_at" in l]) == 1


def test_cells_of_near_customers_are_dealt_by_their_number(spark):
    vectors = spark.createDataFrame([(f"C{i}", [float(i)]) for i in range(20)], "key string, features array<double>").coalesce(1)
    cells = dn.pivot_cells(vectors, np.arange(0.0, 20, 4)[:, None], eps=0.5)
    assert cells.rdd.getNumPartitions() == 10


def test_standardised_points_build_the_features_once(spark, monkeypatch):
    built = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def spend(i):
        built.add(1)
        return float(i)

    rows = spark.range(10).select(F.col("id").cast("string").alias("customer_id"), spend("id").alias("spend"))
    monkeypatch.setattr(segment, "feature_matrix_all", lambda *_: rows)
    assert segment._points(spark, "").count() == 10
    assert built.value == 10
