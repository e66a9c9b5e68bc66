"""Global positions follow the order exactly, with no gaps or repeats."""

from pyspark.sql import functions as F

from basketlens.functions.ordering import with_global_position


def test_positions_are_a_permutation_in_order(spark):
    df = spark.range(0, 20011).select((F.col("id") * 7919 % 20011).alias("k"), (F.col("id") % 7).alias("g"))
    rows = with_global_position(df, [F.col("g"), F.col("k").desc()]).collect()
    assert sorted(r.position for r in rows) == list(range(1, 20012))
    ordered = sorted(rows, key=lambda r: r.position)
    assert all((a.g, -a.k) < (b.g, -b.k) for a, b in zip(ordered, ordered[1:]))


def test_empty_input_gives_no_rows(spark):
    df = spark.range(0).select(F.col("id").alias("k"))
    assert with_global_position(df, [F.col("k")]).count() == 0


def test_smallest_n_is_exact_with_ties(spark):
    from basketlens.functions.ordering import smallest_n
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").alias("tie"))
    for n in (1, 10, 100, 1000, 4999, 6000):
        got = [(r.k, r.tie) for r in smallest_n(df, n, F.col("k"), [F.col("tie")]).collect()]
        want = sorted((i % 97, i) for i in range(5000))[:n]
        assert sorted(got) == want


def test_exact_quantiles_equal_numpy(spark):
    import numpy as np
    from basketlens.functions.ordering import exact_quantiles
    rng = np.random.default_rng(1)
    # One group of many equal values, one of distinct values, one with a single value and one with nulls only.
    groups = {"even": rng.integers(0, 4, 999).astype(float), "odd": rng.normal(size=500), "one": np.array([7.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("none", None), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    shares = [0.0, 0.25, 0.5, 0.9, 1.0]
    found = {r.g: r["quantiles"] for r in exact_quantiles(df, "g", "v", shares).collect()}
    assert found.keys() == groups.keys()
    assert all(np.allclose(found[g], np.quantile(v, shares)) for g, v in groups.items())
