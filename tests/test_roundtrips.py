"""Exact round trips: staged copies and exported copies read back as their sources."""

import os
from collections import Counter

from pyspark.sql import functions as F

from basketlens.operators.purchases import current_purchases
from basketlens.plans import sources
from basketlens.sources.tables import read_raw


def _hashable(v):
    if isinstance(v, (list, tuple)):
        return tuple(_hashable(x) for x in v)
    return v


def _bag(df):
    return Counter(_hashable(tuple(r)) for r in df.collect())


def test_exports_take_little_more_space_than_their_content(spark, sf001, tmp_path):
    sources.export_csv_json(spark, sf001, str(tmp_path / "export"))
    for kind in ("csv", "json"):
        parts = list((tmp_path / "export" / kind).glob("part-*"))
        plain = sum(len(r.value.encode()) + 1 for r in spark.read.text([str(p) for p in parts]).collect())
        assert 0 < sum(p.stat().st_size for p in parts) < plain / 3


def test_customer_master_any_split_and_rerun(spark, odd, tmp_path):
    from basketlens.plans import quality
    shoppers = read_raw(spark, odd, "shoppers")
    one = quality.upsert_customer_master(spark, shoppers, str(tmp_path / "a"))
    half = F.pmod(F.xxhash64("customer_id", "updated_at"), F.lit(2)) == 0
    split_dir = str(tmp_path / "b")
    quality.upsert_customer_master(spark, shoppers.filter(~half), split_dir)
    two = quality.upsert_customer_master(spark, shoppers.filter(half), split_dir)
    again = quality.upsert_customer_master(spark, shoppers, split_dir)
    assert _bag(one) == _bag(two) == _bag(again)
    assert one.count() == shoppers.select("customer_id").distinct().count()


def test_version_registry_only_appends(spark, odd, tmp_path):
    from basketlens.plans import teamlog
    path = str(tmp_path / "registry")
    first = _bag(teamlog.model_version_registry(spark, odd, path))
    stored = spark.read.parquet(path).count()
    assert _bag(teamlog.model_version_registry(spark, odd, path)) == first
    assert spark.read.parquet(path).count() == stored
