"""Streaming count of security violations from the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.operators.teamlog import audit_ts, parse_audit_lines
from basketlens.schema import raw_schema


def violation_counts(lines: DataFrame) -> DataFrame:
    """Running counts per (kind, type, source); kind is 'violation' or 'malformed'.

    One streaming aggregation keeps both: malformed lines are counted
    under kind 'malformed' (type and source null); other events are dropped
    before the aggregation.
    """
    ev = parse_audit_lines(lines)
    kind = F.when(~F.col("ok"), "malformed").when(F.col("event") == "SECURITY_VIOLATION", "violation")
    return (ev.select(kind.alias("kind"), F.when(F.col("ok"), F.col("type")).alias("type"),
                      F.when(F.col("ok"), F.col("source")).alias("source"), audit_ts().alias("ts"))
            .filter(F.col("kind").isNotNull())
            .groupBy("kind", "type", "source")
            .agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last_ts")))


def run_violation_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int = 1) -> StreamingQuery:
    """Process the audit-line files that have arrived; the state lives in the checkpoint.

    Complete output mode rewrites the small result table after every batch,
    so a replayed batch leaves the same table.
    """
    stream = (spark.readStream.schema(raw_schema("audit_lines"))
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target_dir)

    query = (violation_counts(stream).writeStream.outputMode("complete").foreachBatch(store)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def violations_table(spark: SparkSession, target_dir: str) -> DataFrame:
    """Violations per (type, source) from the stored result."""
    t = spark.read.parquet(target_dir)
    return t.filter(F.col("kind") == "violation").select("type", "source", F.col("n").alias("violations"), "last_ts")


def malformed_lines(spark: SparkSession, target_dir: str) -> int:
    row = spark.read.parquet(target_dir).filter(F.col("kind") == "malformed").agg(F.sum("n")).first()
    return int(row[0] or 0)
