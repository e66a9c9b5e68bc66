"""Jobs on the history of customers: month-end snapshots, churn forecast and moves between segments."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.config import state_path, work_path, write_scratch, write_table
from basketlens.operators import history as hx
from basketlens.operators.segment import SegmentModel
from basketlens.sources.tables import RawTables


def customer_history_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per customer and month end of 2023, as known on that day, and return the table."""
    return write_table(hx.customer_history(RawTables(spark, data_dir).purchases), spark, "customer_history")


def churn_forecast(spark: SparkSession, data_dir: str, trained_on: dt.date = dt.date(2023, 6, 30),
                   scored_on: dt.date = dt.date(2023, 9, 30), until: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Probability that each customer of ``scored_on`` buys nothing until ``until``, and whether they did.

    The model learns from the customers of ``trained_on`` and what was known on
    ``scored_on`` about the time between.  It is saved with its figures, among
    them the area under the ROC curve over the scored customers.
    """
    purchases = RawTables(spark, data_dir).purchases
    history = write_scratch(hx.customer_history(purchases, [trained_on, scored_on]), spark, "churn-history")
    day = dt.timedelta(days=1)
    seen = hx.buyers_between(purchases, trained_on + day, scored_on, known_on=scored_on)
    model = hx.fit_churn(hx.with_churn(history.filter(F.col("snapshot_date") == F.lit(trained_on)), seen))
    later = hx.buyers_between(purchases, scored_on + day, until)
    scored = hx.with_churn(history.filter(F.col("snapshot_date") == F.lit(scored_on)), later)
    result = write_table(scored.select("customer_id", hx.churn_probability(model).alias("churn_probability"), "churned"),
                         spark, "churn_forecast")
    about = {**model, "features": hx.HISTORY_FEATURES, "trained_on": str(trained_on), "scored_on": str(scored_on),
             "roc_area": hx.roc_area(result), "saved_at": dt.datetime.now(dt.timezone.utc).isoformat()}
    spark.createDataFrame([(json.dumps(about),)], "model string").coalesce(1).write.mode("overwrite").text(
        churn_model_path(spark, data_dir))
    return result


def churn_model_path(spark: SparkSession, data_dir: str) -> str:
    return state_path(spark, data_dir, "models", "churn")


def monthly_segment_migration(spark: SparkSession, data_dir: str, fitted_on: dt.date = dt.date(2023, 6, 30)) -> DataFrame:
    """Customers by old and new segment for each month after ``fitted_on``, under the one model fitted on that day."""
    months = [d for d in hx.MONTH_ENDS if d >= fitted_on]
    history = write_scratch(hx.customer_history(RawTables(spark, data_dir).purchases, months), spark, "segment-history")
    model = SegmentModel.fit(history.filter(F.col("snapshot_date") == F.lit(fitted_on)), features=hx.HISTORY_FEATURES,
                             name="monthly_segments")
    model.save(spark, work_path(spark, "models", "monthly_segments"))
    return hx.segment_moves(write_table(model.label(history, ["customer_id", "snapshot_date"]), spark, "monthly_segments"))
