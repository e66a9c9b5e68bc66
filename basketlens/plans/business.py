"""Business and dashboard jobs on model segments and model recommendations.

Production inputs: k-means segments of the customers and ALS
recommendations.  The operators take segments and recommendations as
DataFrames, so any labelling or recommender can feed them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketlens.config import state_path, write_table
from basketlens.operators import business as bx
from basketlens.operators import serving as sv
from basketlens.plans.features import feature_matrix_active, feature_matrix_all
from basketlens.plans.recommend import train_recommender
from basketlens.plans.segment import segment_customers
from basketlens.sources.tables import RawTables


def segment_names(insights: DataFrame, segments: DataFrame) -> DataFrame:
    """(customer_id, cluster, segment_name) from the segment labels and the insight profiles."""
    return segments.select("customer_id", "cluster").join(
        insights.select("cluster", "profile_name"), "cluster", "left").withColumnRenamed("profile_name", "segment_name")


def insights_for(spark: SparkSession, data_dir: str, segments: DataFrame) -> DataFrame:
    return bx.segment_business_insights(feature_matrix_active(spark, data_dir), segments)


def segment_business_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business figures per k-means segment."""
    return insights_for(spark, data_dir, segment_customers(spark, data_dir))


def segment_reports(spark: SparkSession, data_dir: str, segments: DataFrame) -> dict[str, DataFrame]:
    """Revenue, budget, finance and strategy tables for one labelling."""
    profiles = bx.segment_profiles(feature_matrix_all(spark, data_dir), segments)
    revenue = bx.revenue_impact(profiles)
    budget = bx.budget_allocation(profiles)
    return {"revenue_impact": revenue, "budget_allocation": budget,
            "finance_roi": bx.finance_roi(revenue, budget), "marketing_strategy": bx.marketing_strategy(profiles)}


def enriched_recommendations(spark: SparkSession, data_dir: str, recs: DataFrame, segments: DataFrame) -> DataFrame:
    insights = insights_for(spark, data_dir, segments)
    return sv.enrich_recommendations(recs, RawTables(spark, data_dir).catalogue, segment_names(insights, segments))


def export_dashboard_feed(spark: SparkSession, insights: DataFrame, enriched: DataFrame, feed_dir: str) -> DataFrame:
    """Write segments (JSON), recommendations (Parquet) and the KPI row (JSON) into ``feed_dir``.

    Each part replaces that of an earlier feed.
    """
    insights = write_table(insights, spark, "dashboard_segments")
    insights.write.mode("overwrite").json(os.path.join(feed_dir, "segments"))
    enriched.write.mode("overwrite").parquet(os.path.join(feed_dir, "recommendations"))
    kpi = write_table(bx.kpi_summary(insights), spark, "dashboard_kpi")
    kpi.write.mode("overwrite").json(os.path.join(feed_dir, "kpi"))
    return kpi


def dashboard_feed_export(spark: SparkSession, data_dir: str, feed_dir: str | None = None) -> DataFrame:
    """Dashboard feed from model segments and ALS recommendations."""
    segments = segment_customers(spark, data_dir)
    insights = insights_for(spark, data_dir, segments)
    enriched = sv.enrich_recommendations(train_recommender(spark, data_dir), RawTables(spark, data_dir).catalogue,
                                         segment_names(insights, segments))
    return export_dashboard_feed(spark, insights, enriched, feed_dir or state_path(spark, data_dir, "dashboard_feed"))
