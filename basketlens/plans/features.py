"""Feature jobs: each reads the raw tables of a data folder and returns a DataFrame.

Jobs that the pipeline persists write their table into the shared work
folder and return the rows read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from basketlens.config import write_scratch, write_table
from basketlens.operators import features as fx
from basketlens.operators import purchases as px
from basketlens.sources.tables import RawTables


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.current_purchases(RawTables(spark, data_dir).purchases)


def current_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current purchases table (partitioned by year_month) and return it."""
    return write_table(_current(spark, data_dir), spark, "current_purchases", partition_by=["year_month"])


def rfm_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.rfm_fixed(_current(spark, data_dir))


def _stage(spark: SparkSession, name: str):
    return lambda df: write_scratch(df, spark, name)


def rfm_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.rfm_snapshot(_current(spark, data_dir), _stage(spark, "snapshot_rfm_base"))


def rfm_for_period(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2023, 7, 1),
                   end: dt.date = dt.date(2023, 9, 30)) -> DataFrame:
    """RFM for a date range over the month-partitioned current purchases table.

    The table is written once partitioned by year_month; the range read
    then lists and scans only the month folders that overlap the range.
    """
    return fx.rfm_for_period(current_purchases(spark, data_dir), start, end)


def clv_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.clv_proxy(fx.rfm_fixed(_current(spark, data_dir)))


def clv_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.clv_scaled(fx.rfm_snapshot(_current(spark, data_dir), _stage(spark, "snapshot_rfm_base")))


def promo_product_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.promo_product_explode(RawTables(spark, data_dir).promo_offers)


def promo_sensitivity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return fx.promo_sensitivity_overlap(px.current_purchases(t.purchases), t.promo_offers)


def promo_sensitivity_last(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return fx.promo_sensitivity_last(px.current_purchases(t.purchases), t.promo_offers)


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return fx.category_affinity(px.current_purchases(t.purchases), t.catalogue)


def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return fx.category_spend(px.current_purchases(t.purchases), t.catalogue)


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.channel_counts(_current(spark, data_dir))


def preferred_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.preferred_channel(fx.channel_counts(_current(spark, data_dir)))


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.basket_stats(_current(spark, data_dir))


def purchases_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables(spark, data_dir)
    return px.purchases_with_customers(px.current_purchases(t.purchases), t.shoppers)


def feature_matrix_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-shopper feature matrix as a lazy plan (not written)."""
    t = RawTables(spark, data_dir)
    return fx.feature_matrix_all(px.current_purchases(t.purchases), t.shoppers, t.catalogue, t.promo_offers)


def build_feature_matrix_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the all-shopper feature matrix table and return it."""
    return write_table(feature_matrix_all(spark, data_dir), spark, "feature_matrix_all")


def feature_matrix_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active-customer matrix; its per-customer aggregate is written once as a scratch table."""
    t = RawTables(spark, data_dir)
    return fx.feature_matrix_active(px.current_purchases(t.purchases), t.shoppers, t.catalogue, t.promo_offers,
                                    stage=lambda df: write_scratch(df, spark, "active_customer_base"))


def build_feature_matrix_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the active-customer feature matrix table and return it."""
    return write_table(feature_matrix_active(spark, data_dir), spark, "feature_matrix_active")


def customer_sample(spark: SparkSession, data_dir: str, n: int = 200000, seed: int = 42) -> DataFrame:
    return fx.customer_sample(feature_matrix_all(spark, data_dir), n, seed, RawTables(spark, data_dir).shoppers)


def top_active_customers(spark: SparkSession, data_dir: str, n: int = 100000) -> DataFrame:
    return fx.top_active_customers(_current(spark, data_dir), n)
