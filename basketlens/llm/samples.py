"""Bounded samples of labelled documents, chosen by hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """doc_id and ``label`` of up to ``per_label`` rows of each label: those not ``long`` first, then in hash order.

    ``rows`` needs doc_id, ``long`` and the label.  The rows of each label are counted first, and only those with a
    hash below a cutoff are ranked: about twice as many as wanted, however many rows and tasks there are.
    """
    wanted = 2 * per_label + 50
    shares = rows.groupBy(label, "long").agg((F.lit(wanted) / F.count("*")).alias("_share"))
    near = (rows.withColumn("_h", F.xxhash64("doc_id")).join(F.broadcast(shares), [label, "long"])
            .filter(F.col("_h") / 2.0 ** 64 + 0.5 <= F.col("_share")))
    order = Window.partitionBy(label).orderBy("long", "_h", "doc_id")
    return near.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= per_label).select("doc_id", label).distinct()
