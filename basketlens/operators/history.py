"""Customer features as they were known at past month ends, and what follows from them:
a churn forecast and moves between segments.

A purchase can arrive late or be corrected, so today's table says more about
a past day than anyone knew then.  Each stored version of a purchase holds from
the day it arrived until the next version arrived; a snapshot reads the versions
that held on its day and stays the same for ever.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTH_ENDS = [dt.date(2023 + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in range(1, 13)]
HISTORY_FEATURES = ["recency_days", "frequency", "monetary", "frequency_90d", "monetary_90d"]


def purchase_versions(purchases: DataFrame) -> DataFrame:
    """Every version of a purchase with ``arrived`` and ``replaced``: the first day it held and the first it no longer did.

    Repeated rows and versions that were replaced on the day they came hold on no day.
    """
    arrived = F.to_date("ingested_at")
    following = F.lead(arrived).over(Window.partitionBy("transaction_id").orderBy("ingested_at"))
    return (purchases.select("transaction_id", "customer_id", "date", "amount", "ingested_at")
            .withColumns({"arrived": arrived, "replaced": following}).drop("ingested_at"))


def held_on(day: Column) -> Column:
    """Whether a version was the known one at the end of ``day``."""
    return (F.col("arrived") <= day) & (F.col("replaced").isNull() | (F.col("replaced") > day))


def customer_history(purchases: DataFrame, month_ends: list[dt.date] = MONTH_ENDS) -> DataFrame:
    """Recency, frequency and spend per customer and month end, over all of the year so far and the last 90 days.

    Purchases count from the first day of the first month end's year.  Each
    version goes to the month ends it held on and is added up within its task
    first, so a customer with very many purchases needs no task of their own.
    """
    first = dt.date(min(month_ends).year, 1, 1)
    days = F.array(*[F.lit(d) for d in month_ends])
    counted = purchase_versions(purchases).filter(F.col("customer_id").isNotNull() & (F.col("date") >= F.lit(first)))
    rows = counted.withColumn("snapshot_date", F.explode(F.filter(days, lambda d: held_on(d) & (F.col("date") <= d))))
    recent = F.datediff("snapshot_date", "date") < 90
    return rows.groupBy("customer_id", "snapshot_date").agg(
        F.datediff("snapshot_date", F.max("date")).alias("recency_days"),
        F.count("*").alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("monetary"),
        F.count_if(recent).alias("frequency_90d"),
        F.coalesce(F.sum(F.when(recent, F.col("amount"))), F.lit(0.0)).alias("monetary_90d"))


def buyers_between(purchases: DataFrame, start: dt.date, end: dt.date, known_on: dt.date | None = None) -> DataFrame:
    """Distinct customers with a purchase dated start..end, as known on a day or today."""
    held = held_on(F.lit(known_on)) if known_on else F.col("replaced").isNull()
    return purchase_versions(purchases).filter(held & F.col("date").between(F.lit(start), F.lit(end))).select("customer_id").distinct()


def with_churn(snapshot: DataFrame, buyers: DataFrame) -> DataFrame:
    """Snapshot rows with ``churned``: whether the customer is not among the later buyers."""
    later = buyers.filter("customer_id is not null").withColumn("_bought", F.lit(True))
    return snapshot.join(later, "customer_id", "left").withColumn("churned", F.col("_bought").isNull()).drop("_bought")


def churn_inputs() -> Column:
    """History features on a logarithmic scale; negative spend keeps its sign."""
    return F.array(*[F.signum(F.col(c).cast("double")) * F.log1p(F.abs(F.col(c).cast("double"))) for c in HISTORY_FEATURES])


def fit_churn(labelled: DataFrame) -> dict:
    """Weights and intercept of a logistic regression of ``churned`` on the history features.

    Weights are rounded to nine digits, below which the order in which tasks
    report would show.  With one outcome only, or no rows, the share of churned
    rows decides, kept off 0 and 1.
    """
    n, churned = labelled.agg(F.count("*"), F.count_if("churned")).first()
    if churned in (0, n):
        share = (churned + 1) / (n + 2)
        return {"weights": [0.0] * len(HISTORY_FEATURES), "intercept": math.log(share / (1 - share)), "rows": n}
    data = labelled.select(array_to_vector(churn_inputs()).alias("features"), F.col("churned").cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-4, maxIter=200, tol=1e-9).fit(data)
    return {"weights": [round(float(w), 9) for w in model.coefficients], "intercept": round(float(model.intercept), 9), "rows": n}


def churn_probability(model: dict) -> Column:
    """Probability from the fitted weights, computed in the plan."""
    inputs = churn_inputs()
    score = sum((inputs[i] * w for i, w in enumerate(model["weights"])), F.lit(model["intercept"]))
    return 1 / (1 + F.exp(-score))


def roc_area(scored: DataFrame) -> float | None:
    """Area under the ROC curve of churn_probability; None unless both outcomes occur."""
    if scored.select("churned").distinct().count() < 2:
        return None
    rows = scored.select("churn_probability", F.col("churned").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="churn_probability", numBins=0).evaluate(rows)


def segment_moves(labels: DataFrame) -> DataFrame:
    """Customers per month end and pair of old and new cluster, with the share that stayed.

    ``labels`` has customer_id, snapshot_date and cluster.  A month is stable if
    more than 80 percent of its customers kept their cluster.
    """
    before = labels.select("customer_id", F.last_day(F.add_months("snapshot_date", 1)).alias("snapshot_date"),
                           F.col("cluster").alias("from_cluster"))
    moves = (labels.join(before, ["customer_id", "snapshot_date"])
             .groupBy(F.col("snapshot_date").alias("month_end"), "from_cluster", F.col("cluster").alias("to_cluster"))
             .agg(F.count("*").alias("customers")))
    month = Window.partitionBy("month_end")     # at most one row per pair of clusters
    stayed = F.sum(F.when(F.col("from_cluster") == F.col("to_cluster"), F.col("customers")).otherwise(0)).over(month)
    return (moves.withColumn("stability_pct", 100 * stayed / F.sum("customers").over(month))
            .withColumn("stable", F.col("stability_pct") > 80))
