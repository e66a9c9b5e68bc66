"""Positions in a global order computed without a single-task sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.config import checkpoint


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in a total order, without a single-task sort.

    Rows are range-partitioned on the order and sorted within partitions;
    ``monotonically_increasing_id`` then carries (partition, row in
    partition).  Per-partition row counts (one row per partition) give each
    partition's offset, broadcast back to the rows.  The tagged rows are
    checkpointed once, so the counts and the rows see the same partitions.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ids = ranged.withColumn("_mid", F.monotonically_increasing_id())
    ids = checkpoint(ids.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return (ids.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
            .drop("_mid", "_part", "_local", "_offset"))


def smallest_n(df: DataFrame, n: int, key: Column, tie: list[Column] | None = None) -> DataFrame:
    """The n rows with the smallest ``key`` (ties ordered by ``tie``), exactly.

    A plain ``orderBy().limit(n)`` merges n rows from every task in one
    task.  Here an approximate quantile gives a cutoff just past the n-th
    key; every task keeps only rows at or below it, so about n rows reach the
    final ordered limit.  If the cutoff falls short of n rows it is widened
    and tried again, so the result is always the exact n smallest.
    """
    total = df.count()
    if total <= n:
        return df
    frac, slack = n / total, 0.02
    while True:
        q = min(1.0, frac * (1 + slack) + 20.0 / total)
        cutoff = df.select(F.percentile_approx(key, q, 10000)).first()[0]
        candidates = df.filter(key <= F.lit(cutoff))
        if q >= 1.0 or candidates.count() >= n:
            break
        slack *= 4
    return candidates.orderBy(key, *(tie or [])).limit(n)


def exact_quantiles(rows: DataFrame, group: str, value: str, shares: list[float]) -> DataFrame:
    """``group`` and ``quantiles``: exact quantiles of each group with linear interpolation, nulls left out.

    Equal values are counted first.  The counts lie in ranges of values, whose
    sums tell which range holds a wanted rank, so no task needs all values of a group.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_n"))
    ranged = checkpoint(counts.repartitionByRange(group, value).withColumn("_part", F.spark_partition_id()))
    sums = ranged.groupBy("_part", group).agg(F.sum("_n").alias("_sum"))    # one row per range and group
    all_ranges = Window.partitionBy(group)
    before = sums.select("_part", group, F.sum("_sum").over(all_ranges).alias("_total"),
                         (F.sum("_sum").over(all_ranges.orderBy("_part")) - F.col("_sum")).alias("_before"))
    so_far = F.sum("_n").over(Window.partitionBy("_part", group).orderBy(value))
    placed = ranged.withColumn("_upto", so_far).join(F.broadcast(before), ["_part", group]).withColumn(
        "_upto", F.col("_upto") + F.col("_before"))

    def at(rank):
        """The value at a rank from 0, known to the one row whose copies cover it."""
        return F.max(F.when((F.col("_upto") > rank) & (F.col("_upto") - F.col("_n") <= rank), F.col(value)))

    ranks = [(F.col("_total") - 1) * F.lit(float(p)) for p in shares]
    ends = [(at(F.floor(r)).alias(f"_low{i}"), at(F.ceil(r)).alias(f"_high{i}"), F.max(r - F.floor(r)).alias(f"_part{i}"))
            for i, r in enumerate(ranks)]
    found = placed.groupBy(group).agg(*[x for end in ends for x in end])
    return found.select(group, F.array(*[F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * F.col(f"_part{i}")
                                         for i in range(len(shares))]).alias("quantiles"))
