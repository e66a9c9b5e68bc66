"""Quality, profiling and cleaning jobs over the raw tables of a data folder."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.config import state_path, write_scratch
from basketlens.operators import clean as cx
from basketlens.operators import profile as prof
from basketlens.operators import quality as qx
from basketlens.operators.purchases import current_purchases as _current_rows
from basketlens.sources.tables import RawTables, read_stored

MASTER_AND_TRANSACTION_TABLES = ["purchases", "shoppers", "catalogue", "promo_offers", "partner_feed"]


def _tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    t = RawTables(spark, data_dir)
    return {n: getattr(t, n) for n in names}


def _stored(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_stored(spark, data_dir, n) for n in names}


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current_rows(RawTables(spark, data_dir).purchases)


def _current_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and measures of the current purchases, stored for jobs that read them twice."""
    return write_scratch(_current(spark, data_dir).select("transaction_id", *prof.MEASURES), spark, "current-measures")


def null_fraction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return qx.null_fraction_profile(_tables(spark, data_dir, MASTER_AND_TRANSACTION_TABLES))


def missing_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return qx.missing_rate_ranking(null_fraction_profile(spark, data_dir))


KEY_COLUMNS = [("shoppers", "customer_id"), ("purchases", "transaction_id"), ("purchases", "customer_id"),
               ("catalogue", "product_id"), ("promo_offers", "promo_id"), ("partner_feed", "txn_ref")]

APPROX_KEY_COLUMNS = [("purchases", "transaction_id"), ("purchases", "customer_id"),
                      ("shoppers", "customer_id"), ("partner_feed", "txn_ref")]


def key_duplicate_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return qx.key_duplicate_fraction([(tb, c, getattr(t, tb)) for tb, c in KEY_COLUMNS])


def approx_key_duplicate_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return qx.approx_key_duplicate_fraction([(tb, c, getattr(t, tb)) for tb, c in APPROX_KEY_COLUMNS])


def table_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return qx.table_quality_checks(_tables(spark, data_dir, ["shoppers", "purchases", "catalogue", "promo_offers"]))


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return qx.referential_integrity(t.purchases, "customer_id", t.shoppers, "customer_id",
                                    "purchases.customer_id", "shoppers.customer_id").unionByName(
        qx.referential_integrity(t.purchases, "product_id", t.catalogue, "product_id",
                                 "purchases.product_id", "catalogue.product_id"))


def schema_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qx.schema_check_report(_stored(spark, data_dir, ["shoppers", "purchases", "catalogue"]))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return qx.table_profile(_stored(spark, data_dir, MASTER_AND_TRANSACTION_TABLES + ["feed_files"]))


def upload_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return qx.upload_quality_summary(_tables(spark, data_dir, ["shoppers", "purchases", "catalogue", "promo_offers"]))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.describe_columns(_current(spark, data_dir))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.numeric_histograms(_current(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.correlation_matrix(_current(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.value_counts(_current(spark, data_dir))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.minmax_scale(_current_measures(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cx.category_codes(RawTables(spark, data_dir).catalogue)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cx.clean_table(RawTables(spark, data_dir).shoppers)


def parse_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cx.parse_date_columns(RawTables(spark, data_dir).shoppers)


def outlier_capping(spark: SparkSession, data_dir: str) -> DataFrame:
    return cx.outlier_capping(_current_measures(spark, data_dir))


def approx_distinct_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_distinct_customers_per_product(_current(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return prof.approx_spend_quantiles(_current_rows(t.purchases), t.catalogue)


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_median_impute(_current_measures(spark, data_dir))


def latest_master_version(spark: SparkSession, master_dir: str) -> tuple[int, DataFrame | None]:
    """Highest version number stored under ``master_dir`` and its rows."""
    if not _exists(spark, master_dir):
        return 0, None
    versions = spark.read.parquet(master_dir).select(F.max("version")).first()[0]
    if versions is None:
        return 0, None
    return int(versions), spark.read.parquet(os.path.join(master_dir, f"version={int(versions)}"))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def upsert_customer_master(spark: SparkSession, batch: DataFrame, master_dir: str) -> DataFrame:
    """Merge a batch of shopper rows into the customer master and store a new version.

    Each upsert writes a complete new version folder next to the earlier
    ones (readers keep using the version they started with); the merged rows
    are the latest version per customer, so a repeated batch changes nothing.
    """
    version, master = latest_master_version(spark, master_dir)
    merged = cx.merge_customer_master(master, batch)
    target = os.path.join(master_dir, f"version={version + 1}")
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def customer_master_upsert(spark: SparkSession, data_dir: str, master_dir: str | None = None) -> DataFrame:
    """Upsert all shopper rows into the customer master, which stays from run to run."""
    master_dir = master_dir or state_path(spark, data_dir, "customer_master")
    return upsert_customer_master(spark, RawTables(spark, data_dir).shoppers, master_dir)


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of purchase measures between the first and second half of the trade year."""
    return prof.feature_drift_psi(_current(spark, data_dir), (dt.date(2023, 1, 1), dt.date(2023, 6, 30)),
                                  (dt.date(2023, 7, 1), dt.date(2023, 12, 31)))
