"""Jobs on baskets, promotions, retention and purchases that cannot be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.config import write_scratch, write_table
from basketlens.operators import baskets as bk
from basketlens.operators.purchases import current_purchases
from basketlens.sources.tables import RawTables


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current purchases, stored once for jobs that read them several times."""
    return write_scratch(current_purchases(RawTables(spark, data_dir).purchases), spark, "current-purchases")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.products_bought_together(_current(spark, data_dir))


def promotion_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.promotion_performance(_current(spark, data_dir), RawTables(spark, data_dir).promo_offers)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.retention_cohorts(current_purchases(RawTables(spark, data_dir).purchases))


def quarantine_bad_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write purchases without a fault, those with faults and their reasons, and the number of rows per reason.

    Returns the ids and reasons of the purchases set aside.
    """
    tables = RawTables(spark, data_dir)
    judged = write_scratch(bk.with_reasons(current_purchases(tables.purchases), tables.shoppers, tables.catalogue),
                           spark, "judged-purchases")
    write_table(judged.filter(F.size("reasons") == 0).drop("reasons"), spark, "clean_purchases")
    aside = write_table(judged.filter(F.size("reasons") > 0), spark, "quarantined_purchases")
    write_table(aside.select(F.explode("reasons").alias("reason")).groupBy("reason").count(), spark, "quarantine_counts")
    return aside.select("transaction_id", "reasons")
