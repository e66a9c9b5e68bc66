"""Checks of promotion codes on the purchase stream, with verdicts that later corrections withdraw."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import norm_text, parse_date_any
from basketlens.operators.purchases import current_promotions, latest_per_key
from basketlens.streaming.purchases import current_table, write_snapshot


def promotion_terms(promo_offers: DataFrame) -> DataFrame:
    """promo_id with the period, products and channel of its current revision."""
    return current_promotions(promo_offers).select(
        "promo_id", parse_date_any("start_date", ("yyyy-MM-dd",)).alias("_start"),
        parse_date_any("end_date", ("yyyy-MM-dd",)).alias("_end"),
        F.transform("eligible_products", lambda p: F.trim(p)).alias("_products"), norm_text("channel").alias("_channel"))


def code_verdicts(purchases: DataFrame, terms: DataFrame) -> DataFrame:
    """Purchases with the code they used (promo_id) and the first reason against it, or ``valid``.

    Both are null for a purchase without a code.  A null never meets a term.
    """
    code = F.upper(F.trim("promo_code_applied"))
    rows = purchases.select("transaction_id", "ingested_at", "date", "product_id", norm_text("channel").alias("_bought"),
                            F.when(code != "", code).alias("promo_id"))
    known = terms.withColumn("_known", F.lit(True))

    def fails(condition):
        return ~F.coalesce(condition, F.lit(False))

    verdict = (F.when(F.col("promo_id").isNull(), None)
               .when(F.col("_known").isNull(), "unknown_code")
               .when(fails(F.col("date").between(F.col("_start"), F.col("_end"))), "outside_period")
               .when((F.col("product_id") == "") | fails(F.array_contains("_products", F.col("product_id"))), "wrong_product")
               .when(fails((F.col("_channel") == "all") | (F.col("_channel") == F.col("_bought"))), "wrong_channel")
               .otherwise("valid"))
    return rows.join(known, "promo_id", "left").select("transaction_id", "ingested_at", "promo_id", verdict.alias("verdict"))


class PromoCodeStream:
    """State of the check: the newest verdict per transaction, kept without the purchases themselves.

    A batch writes one row for each transaction it brings, also if that no
    longer has a code: such a row withdraws the earlier verdict.  Batches need
    not read the state, and a replayed batch overwrites its own folder, so rows
    are neither lost nor doubled.  Every few batches the state is compacted.
    """

    def __init__(self, spark: SparkSession, target_dir: str, promo_offers: DataFrame, compact_every: int = 10):
        self.spark, self.target_dir, self.compact_every = spark, target_dir, compact_every
        self.terms = promotion_terms(promo_offers)

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch, "transaction_id", "ingested_at")
        code_verdicts(newest, self.terms).write.mode("overwrite").parquet(
            os.path.join(self.target_dir, "verdicts", f"batch_id={batch_id}"))
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            write_snapshot(self.spark, self.target_dir, batch_id, "verdicts")

    def verdicts(self) -> DataFrame | None:
        """transaction_id, promo_id and verdict of every current purchase with a code."""
        table = current_table(self.spark, self.target_dir, name="verdicts")
        return table and table.filter("verdict is not null").select("transaction_id", "promo_id", "verdict")
