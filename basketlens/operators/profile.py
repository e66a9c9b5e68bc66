"""Exploratory profiles of the current purchases: descriptive statistics,
histograms, correlations, value counts and approximate sketches.

Global statistics are computed as aggregations whose partial results merge
in a bounded buffer (sums, counts, sketches);
per-value counts go through a distributed ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.ordering import exact_quantiles
from basketlens.operators.purchases import product_categories

MEASURES = ["quantity", "unit_price", "amount"]
CATEGORICALS = ["channel", "payment_method", "promo_code_applied"]


def describe_columns(current: DataFrame, numeric=MEASURES, text=CATEGORICALS) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max of
    the measures; count, distinct count, top value (smallest on ties) and its
    frequency of the text columns.

    One aggregation serves every measure and every text count.  Quartiles come
    from counts per range of values, and the top text value of a column is the
    min over (-count, value) of one stacked count.
    """
    aggs = []
    for i, c in enumerate(numeric):
        aggs += [F.count(c).alias(f"count__{i}"), F.avg(c).alias(f"mean__{i}"),
                 F.stddev_samp(c).alias(f"std__{i}"), F.min(c).cast("double").alias(f"min__{i}"),
                 F.max(c).cast("double").alias(f"max__{i}")]
    aggs += [F.count(c).alias(f"tcount__{i}") for i, c in enumerate(text)]
    row = current.agg(*aggs)
    stacked = current.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in numeric])))
    quartiles = exact_quantiles(stacked, "column", "value", [0.25, 0.5, 0.75])
    num = row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"count__{i}").alias("count"),
                 F.col(f"mean__{i}").alias("mean"),
                 F.when(F.col(f"count__{i}") >= 2, F.col(f"std__{i}")).alias("std"),
                 F.col(f"min__{i}").alias("min"), F.col(f"max__{i}").alias("max"))
        for i, c in enumerate(numeric)])))
    num = num.join(quartiles, "column", "left").select(
        "column", "count", "mean", "std", "min", *[F.col("quantiles")[i].alias(q) for i, q in enumerate(("p25", "p50", "p75"))],
        "max", *[F.lit(None).cast(t).alias(n) for n, t in
                            (("n_unique", "bigint"), ("top", "string"), ("freq", "bigint"))])
    counts = row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"tcount__{i}").alias("count")) for i, c in enumerate(text)])))
    pairs = current.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in text])))
    tops = (pairs.filter(F.col("value").isNotNull())
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("column").agg(F.count(F.lit(1)).alias("n_unique"),
                                   F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("b")))
    txt = counts.join(tops, "column", "left").select(
        "column", "count", *[F.lit(None).cast("double").alias(n) for n in
                             ("mean", "std", "min", "p25", "p50", "p75", "max")],
        F.coalesce(F.col("n_unique"), F.lit(0)).cast("bigint").alias("n_unique"),
        F.col("b.value").alias("top"), (-F.col("b.neg")).cast("bigint").alias("freq"))
    return num.unionByName(txt)


def numeric_histograms(current: DataFrame, columns=MEASURES, bins: int = 30) -> DataFrame:
    """Equal-width histograms with ``bins`` bins per measure (last bin closed).

    Bounds come from one global aggregation; counts from a ``groupBy`` on
    (column, bin); empty bins are filled from a generated grid of
    ``sequence(0, bins-1)``, not from a join with the data.
    """
    stacked = current.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns])))
    stacked = stacked.filter(F.col("x").isNotNull())
    bounds = stacked.groupBy("column").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    binned = stacked.join(F.broadcast(bounds), "column").select(
        "column",
        F.when(F.col("hi") == F.col("lo"), F.lit(0))
        .otherwise(F.least(F.floor((F.col("x") - F.col("lo")) / w), F.lit(bins - 1))).cast("int").alias("bin"))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("column", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["column", "bin"], "left")
            .select("column", "bin", (F.col("lo") + F.col("bin") * w).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * w).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def correlation_matrix(current: DataFrame, columns=MEASURES) -> DataFrame:
    """Pearson correlation for every ordered pair over pairwise non-null rows."""
    aggs = []
    pairs = [(a, b) for a in columns for b in columns]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count_if(both).alias(f"n__{i}"),
                 F.corr(F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))).alias(f"r__{i}")]
    row = current.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n__{i}").alias("n"),
                 F.when((F.col(f"n__{i}") >= 2) & ~F.isnan(F.col(f"r__{i}")), F.col(f"r__{i}")).alias("corr"))
        for i, (a, b) in enumerate(pairs)])))


def value_counts(current: DataFrame, columns=CATEGORICALS) -> DataFrame:
    """Frequency of each stored value (null included) of the categorical columns.

    The columns are stacked into (column, value) pairs so a single
    ``groupBy`` with map-side combining counts them all.
    """
    stacked = current.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])))
    return stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def minmax_scale(current: DataFrame, columns=MEASURES, key: str = "transaction_id") -> DataFrame:
    """Scale each measure to [0, 1] by its global min and max; constant columns stay unchanged.

    All bounds come from one pass.
    """
    bounds = current.agg(*[F.struct(F.min(c).cast("double"), F.max(c).cast("double")) for c in columns]).first()
    out = [key]
    for c, (lo, hi) in zip(columns, bounds):
        x = F.col(c).cast("double")
        out.append(((x - F.lit(lo)) / F.lit(hi - lo) if lo is not None and hi > lo else x).alias(c))
    return current.select(*out)


def approx_distinct_customers_per_product(current: DataFrame, log_entries: int = 13) -> DataFrame:
    """Estimated distinct customers per product, in one pass.

    A theta sketch of fixed size per product counts exactly up to
    2 ** ``log_entries`` customers and within about one percent beyond.
    """
    rows = current.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    sketch = F.theta_sketch_agg("customer_id", log_entries)
    return rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("exact_rows"),
                                          F.theta_sketch_estimate(sketch).cast("double").alias("approx_customers"))


def approx_spend_quantiles(current: DataFrame, catalogue: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of line amounts per category.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose
    rank error is at most n / accuracy.
    """
    cats = product_categories(catalogue).withColumnRenamed("product_id", "_cp")
    rows = current.filter(F.col("amount").isNotNull())
    rows = rows.join(cats, rows["product_id"] == cats["_cp"], "left").select(
        F.coalesce(F.col("category"), F.lit("unknown")).alias("category"), "amount")
    q = F.percentile_approx("amount", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "category", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_median_impute(current: DataFrame, columns=MEASURES, key: str = "transaction_id",
                         accuracy: int = 10000) -> DataFrame:
    """Fill nulls of each measure with an approximate median from one pass."""
    medians = current.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy) for c in columns]).first()
    return current.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(m)).alias(c) for c, m in zip(columns, medians)])


def feature_drift_psi(current: DataFrame, period_a: tuple, period_b: tuple, columns=MEASURES,
                      bins: int = 10, floor: float = 1e-6, threshold: float = 0.10) -> DataFrame:
    """Population stability index of each measure between two date periods.

    Bins are equal-width over the joint min..max of both periods; shares are
    floored at ``floor``; drift is flagged above ``threshold``.  One
    aggregation gives the bounds, one ``groupBy`` the bin counts, and the
    bin grid comes from ``sequence`` so empty bins take part.
    """
    period = (F.when(F.col("date").between(F.lit(period_a[0]), F.lit(period_a[1])), "a")
              .when(F.col("date").between(F.lit(period_b[0]), F.lit(period_b[1])), "b"))
    rows = current.select(period.alias("p"), *columns).filter(F.col("p").isNotNull())
    stacked = rows.select("p", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in columns])))
    stacked = stacked.filter(F.col("x").isNotNull())
    bounds = stacked.groupBy("feature").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.count_if(F.col("p") == "a").alias("n_a"), F.count_if(F.col("p") == "b").alias("n_b"))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor(bins * (F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo"))), F.lit(bins - 1)))
    counts = (stacked.join(F.broadcast(bounds.select("feature", "lo", "hi")), "feature")
              .groupBy("feature", b.cast("int").alias("bin"))
              .agg(F.count_if(F.col("p") == "a").alias("ca"), F.count_if(F.col("p") == "b").alias("cb")))
    grid = bounds.select("feature", "n_a", "n_b", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    cells = grid.join(counts, ["feature", "bin"], "left")
    pa = F.greatest(F.coalesce(F.col("ca"), F.lit(0)) / F.col("n_a"), F.lit(floor))
    pb = F.greatest(F.coalesce(F.col("cb"), F.lit(0)) / F.col("n_b"), F.lit(floor))
    out = cells.groupBy("feature").agg(F.sum((pb - pa) * F.log(pb / pa)).alias("psi"),
                                       F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
    return out.select("feature", "psi", (F.col("psi") > threshold).alias("drift"), "n_a", "n_b")
