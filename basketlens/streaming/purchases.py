"""Streaming jobs over the purchase feed: current-purchases upsert, running
RFM per customer and daily promotion uptake.

The stream is read with Structured Streaming and each micro-batch is merged
with ``foreachBatch``.  Every batch writes its changes into a folder named
after its batch id (overwritten if the batch is replayed after a failure),
and a table is read as the latest version per key over the newest
compacted snapshot and the change folders written after it (merge on
read).  Restarting from the checkpoint therefore neither loses nor doubles
rows, whatever the batch sizes.

Only keys touched by a batch are recomputed: its transactions, the
customers and dates of their new and previous versions.  Corrections that
move a transaction to another customer or date update both sides.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators.features import FIXED_REFERENCE_DATE, rfm_fixed
from basketlens.operators.purchases import is_promo_flag, latest_per_key
from basketlens.schema import raw_schema


# Customer and date of the version that a changed purchase replaced, stored beside it.
REPLACED = ["_old_customer", "_old_date"]


def _changes(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    if before_batch is not None:
        df = df.filter(F.col("batch_id") < before_batch)
    return df.drop(*REPLACED)


def _latest_snapshot(spark: SparkSession, target_dir: str, before_batch: int | None) -> tuple[int, DataFrame | None]:
    """The newest compacted snapshot covering only batches before ``before_batch``."""
    try:
        snaps = spark.read.parquet(os.path.join(target_dir, "snapshots"))
    except AnalysisException:
        return -1, None
    if before_batch is not None:
        snaps = snaps.filter(F.col("upto") < before_batch)
    upto = snaps.select(F.max("upto")).first()[0]
    if upto is None:
        return -1, None
    return int(upto), spark.read.parquet(os.path.join(target_dir, "snapshots", f"upto={upto}"))


def current_table(spark: SparkSession, target_dir: str, before_batch: int | None = None,
                  name: str = "purchases") -> DataFrame | None:
    """The latest snapshot plus the change folders ``name`` written after it,
    reduced to the latest version per transaction."""
    upto, snap = _latest_snapshot(spark, target_dir, before_batch)
    ch = _changes(spark, os.path.join(target_dir, name), before_batch)
    if ch is not None:
        ch = ch.filter(F.col("batch_id") > upto)
    if snap is not None:
        if ch is None or ch.isEmpty():
            return snap    # has one row per transaction
        snap = snap.withColumn("batch_id", F.lit(upto))
        ch = snap.unionByName(ch)
    if ch is None:
        return None
    return latest_per_key(ch, "transaction_id", "ingested_at", ["batch_id"]).drop("batch_id")


def write_snapshot(spark: SparkSession, target_dir: str, upto: int, name: str = "purchases") -> None:
    """Write the table as of batch ``upto``, from which later readers start."""
    snap = current_table(spark, target_dir, before_batch=upto + 1, name=name)
    if snap is not None:
        snap.write.mode("overwrite").parquet(os.path.join(target_dir, "snapshots", f"upto={upto}"))


def _latest_view(spark: SparkSession, path: str, key: list[str]) -> DataFrame | None:
    ch = _changes(spark, path)
    if ch is None:
        return None
    return latest_per_key(ch, key, "batch_id").filter(~F.col("_deleted")).drop("batch_id", "_deleted")


class PurchaseStream:
    """State folders of one purchase stream: changes of purchases, RFM and daily uptake."""

    def __init__(self, spark: SparkSession, target_dir: str, rfm: bool = True, uptake: bool = True,
                 reference_date: dt.date = FIXED_REFERENCE_DATE, compact_every: int = 10):
        self.spark, self.target_dir = spark, target_dir
        self.rfm, self.uptake, self.reference_date = rfm, uptake, reference_date
        self.compact_every = compact_every

    def _path(self, name: str, batch_id: int | None = None) -> str:
        base = os.path.join(self.target_dir, name)
        return base if batch_id is None else os.path.join(base, f"batch_id={batch_id}")

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch: upsert purchases, then refresh the touched customers and dates.

        The stored purchases are read once for the versions that the batch
        replaces, and once for the rows of touched customers and dates.
        """
        spark = self.spark
        rows = latest_per_key(batch, "transaction_id", "ingested_at")
        before = current_table(spark, self.target_dir, before_batch=batch_id)
        if before is None:
            changed = rows.withColumns({"_old_customer": F.lit(None).cast("string"), "_old_date": F.lit(None).cast("date")})
        else:
            old = before.join(batch.select("transaction_id"), "transaction_id", "left_semi").select(
                "transaction_id", F.col("ingested_at").alias("_old_arrival"),
                F.col("customer_id").alias("_old_customer"), F.col("date").alias("_old_date"))
            newest = F.col("_old_arrival").isNull() | F.coalesce(F.col("ingested_at") >= F.col("_old_arrival"), F.lit(False))
            changed = rows.join(old, "transaction_id", "left").filter(newest).drop("_old_arrival")
        changed.write.mode("overwrite").parquet(self._path("purchases", batch_id))
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)
        if self.rfm or self.uptake:
            changed = spark.read.parquet(self._path("purchases", batch_id))
            after = current_table(spark, self.target_dir).select("customer_id", "date", "amount", "promo_code_applied").persist()
            try:
                self._refresh(changed, after, batch_id)
            finally:
                after.unpersist()

    def _refresh(self, changed: DataFrame, after: DataFrame, batch_id: int) -> None:
        """Write the figures of all customers and dates that the changed purchases have or had."""
        def touched(key: str, old: str) -> DataFrame:
            keys = changed.select(F.explode(F.array(key, old)).alias(key))
            return keys.filter(F.col(key).isNotNull()).distinct()

        if self.rfm:
            keys = touched("customer_id", "_old_customer")
            fresh = rfm_fixed(after.join(keys, "customer_id", "left_semi"), self.reference_date)
            out = (keys.join(fresh, "customer_id", "left")
                   .withColumn("_deleted", F.col("frequency").isNull()))
            out.write.mode("overwrite").parquet(self._path("rfm", batch_id))
        if self.uptake:
            keys = touched("date", "_old_date")
            fresh = daily_promo_uptake(after.join(keys, "date", "left_semi"))
            out = keys.join(fresh, "date", "left").withColumn("_deleted", F.col("lines").isNull())
            out.write.mode("overwrite").parquet(self._path("uptake", batch_id))

    def compact(self, upto: int) -> None:
        """Write the current purchases up to batch ``upto`` as a snapshot.

        Readers then start from the snapshot and read only later change
        folders; earlier folders stay untouched, so replaying a batch still
        gives the same result.
        """
        write_snapshot(self.spark, self.target_dir, upto)

    def current_purchases(self) -> DataFrame | None:
        return current_table(self.spark, self.target_dir)

    def customer_rfm(self) -> DataFrame | None:
        return _latest_view(self.spark, self._path("rfm"), ["customer_id"])

    def daily_uptake(self) -> DataFrame | None:
        return _latest_view(self.spark, self._path("uptake"), ["date"])


def daily_promo_uptake(current: DataFrame) -> DataFrame:
    """Per date: purchase lines, lines with a promotion code and revenue."""
    return current.filter(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(is_promo_flag()).cast("bigint").alias("promo_lines"),
        F.sum("amount").alias("revenue"))


def run_purchase_stream(spark: SparkSession, source_dir: str, state, checkpoint_dir: str,
                        max_files_per_trigger: int = 1) -> StreamingQuery:
    """Process every purchase file that has arrived in ``source_dir``, then stop.

    ``state`` takes each batch by its ``merge_batch``.  The checkpoint remembers which files were processed, so the next run
    continues with new files only.
    """
    stream = (spark.readStream.schema(raw_schema("purchases"))
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    query = (stream.writeStream.foreachBatch(state.merge_batch)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
