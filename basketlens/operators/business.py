"""Business figures per customer segment: revenue, lift, promotion cost,
return on investment, strategy and budget.

Inputs are per-customer feature rows with a segment label.  Everything is
first reduced to one row per segment (a handful of rows), so totals over
segments are plain window sums over that small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Segment profiles in rule order: (name, expected promotion lift in %).
PROFILE_LIFTS = [
    ("High-Value Loyalists", 22.0),
    ("Promo Hunters", 38.0),
    ("Frequent Mid-Value Buyers", 18.0),
    ("At-Risk / Lapsed", 28.0),
    ("Occasional Shoppers", 15.0),
]
PROMO_COST_SHARE = 0.04          # promotion cost as share of segment revenue
ROI_BASE_SHARE = 0.05            # revenue share used as the ROI denominator
FINANCE_COST_SHARE = 0.05        # promotion cost share in the finance view
DEFAULT_AVG_MONETARY = 150.0     # revenue per customer assumed when unknown
LIFT_TARGET_PCT = 15.0


def _all() -> Window:
    return Window.partitionBy(F.lit(1))


def profile_rule(clv: Column, promo: Column, freq: Column, recency: Column) -> tuple[Column, Column]:
    """Profile name and lift of a segment: the first rule that holds."""
    conds = [(clv > 0.6) & (promo < 0.3), promo > 0.5, freq > 8, recency > 60]
    name = F.when(conds[0], PROFILE_LIFTS[0][0])
    lift = F.when(conds[0], PROFILE_LIFTS[0][1])
    for cond, (n, l) in zip(conds[1:], PROFILE_LIFTS[1:4]):
        name = name.when(cond, n)
        lift = lift.when(cond, l)
    return name.otherwise(PROFILE_LIFTS[4][0]), lift.otherwise(PROFILE_LIFTS[4][1])


def segment_business_insights(matrix_active: DataFrame, segments: DataFrame) -> DataFrame:
    """Size, revenue, mean features, profile, lift, cost, net benefit and overall ROI per segment.

    Revenue of a customer is its ``monetary`` feature (sum of non-null
    amounts of current purchases), so no second pass over purchases is needed.
    """
    rows = matrix_active.join(segments.select("customer_id", "cluster"), "customer_id")
    per = rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum("monetary").alias("total_revenue"),
        F.avg("clv_score").alias("avg_clv_score"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("promo_sensitivity_score").alias("avg_promo_sensitivity"))
    name, lift = profile_rule(F.col("avg_clv_score"), F.col("avg_promo_sensitivity"),
                              F.col("avg_frequency"), F.col("avg_recency_days"))
    out = per.select(
        F.col("cluster").cast("int"), "size",
        (100.0 * F.col("size") / F.sum("size").over(_all())).alias("pct_of_total"),
        F.col("total_revenue").cast("double"),
        (F.col("total_revenue") / F.col("size")).alias("avg_revenue_per_customer"),
        "avg_clv_score", "avg_frequency", "avg_recency_days", "avg_promo_sensitivity",
        name.alias("profile_name"), lift.alias("est_lift_pct"))
    out = out.withColumn("promo_cost", PROMO_COST_SHARE * F.col("total_revenue")).withColumn(
        "net_benefit", F.col("total_revenue") * F.col("est_lift_pct") / 100.0 - F.col("promo_cost"))
    roi = 100.0 * F.sum("net_benefit").over(_all()) / F.greatest(
        ROI_BASE_SHARE * F.sum("total_revenue").over(_all()), F.lit(1.0))
    return out.withColumn("overall_roi_pct", roi)


def segment_profiles(matrix_all: DataFrame, segments: DataFrame) -> DataFrame:
    """Size, mean spend and mean promotion sensitivity per segment."""
    rows = matrix_all.join(segments.select("customer_id", "cluster"), "customer_id")
    return rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.avg("monetary").alias("avg_monetary"),
        F.avg("promo_sensitivity_score").alias("sensitivity")).withColumn("cluster", F.col("cluster").cast("int"))


def revenue_impact(profiles: DataFrame) -> DataFrame:
    """Revenue estimate per segment and its share of the total."""
    used = F.when(F.col("avg_monetary").isNull() | (F.col("avg_monetary") <= 0), F.lit(DEFAULT_AVG_MONETARY)) \
        .otherwise(F.col("avg_monetary"))
    out = profiles.select("cluster", "size", used.alias("avg_monetary_used"))
    out = out.withColumn("total_revenue", F.col("size") * F.col("avg_monetary_used"))
    total = F.sum("total_revenue").over(_all())
    return out.withColumn("revenue_share_pct",
                          F.when(total > 0, 100.0 * F.col("total_revenue") / total).otherwise(F.lit(0.0)))


def estimated_lift(s: Column) -> Column:
    """Promotion lift in % as a piecewise function of promotion sensitivity."""
    return (F.when(s > 0.6, 15 + (s - 0.6) * 25)
            .when(s > 0.3, 5 + (s - 0.3) * 20)
            .otherwise(s * 10))


def budget_allocation(profiles: DataFrame) -> DataFrame:
    """Lift per segment and a budget split proportional to size x sensitivity."""
    out = profiles.select("cluster", "size", "sensitivity",
                          estimated_lift(F.col("sensitivity")).cast("double").alias("estimated_lift_pct"),
                          (F.col("size") * F.col("sensitivity")).alias("_w"))
    total = F.sum("_w").over(_all())
    denom = F.when(total == 0, F.lit(1.0)).otherwise(total)
    return out.withColumn("budget_pct", 100.0 * F.col("_w") / denom).drop("_w")


def finance_roi(revenue: DataFrame, budget: DataFrame) -> DataFrame:
    """Incremental revenue, promotion cost and net benefit per segment, with overall ROI."""
    j = budget.select("cluster", "size", F.col("estimated_lift_pct").alias("lift_pct")).join(
        revenue.select("cluster", F.col("total_revenue").alias("_rev")), "cluster", "left")
    base = F.coalesce(F.col("_rev"), F.col("size") * F.lit(DEFAULT_AVG_MONETARY))
    out = j.select("cluster", base.alias("base_revenue"), "lift_pct")
    out = out.withColumn("incremental_revenue", F.col("base_revenue") * F.col("lift_pct") / 100.0) \
        .withColumn("promo_cost", FINANCE_COST_SHARE * F.col("base_revenue"))
    out = out.withColumn("net_benefit", F.col("incremental_revenue") - F.col("promo_cost"))
    cost = F.sum("promo_cost").over(_all())
    return out.withColumn("overall_roi_pct", F.when(cost == 0, F.lit(0.0))
                          .otherwise(100.0 * F.sum("net_benefit").over(_all()) / cost))


def marketing_strategy(profiles: DataFrame) -> DataFrame:
    """Strategy, offer and contact channel per segment by promotion sensitivity."""
    s = F.col("sensitivity")
    return profiles.select(
        "cluster", "size", "sensitivity",
        F.when(s > 0.6, "aggressive").when(s > 0.3, "moderate").otherwise("loyalty").alias("strategy_type"),
        F.when(s > 0.6, "30% off").when(s > 0.3, "15% off").otherwise("loyalty points / VIP perks")
        .alias("discount_offer"),
        F.when(s > 0.6, "email + push notification").when(s > 0.3, "email").otherwise("in-app + loyalty programme")
        .alias("channel"))


def business_case_verdict(insights: DataFrame, approve_at_pct: float = 100.0) -> DataFrame:
    """Approve the promotion business case when the overall ROI reaches the bar."""
    row = insights.agg(F.sum("total_revenue").alias("total_revenue"),
                       F.sum("net_benefit").alias("net_benefit"),
                       F.max("overall_roi_pct").alias("roi_pct"),
                       F.count(F.lit(1)).alias("n_segments"))
    return row.withColumn("verdict", F.when(F.col("roi_pct") >= approve_at_pct, "APPROVED").otherwise("NEEDS_REVIEW"))


def kpi_vs_target(insights: DataFrame) -> DataFrame:
    """Mean estimated promotion lift over segments against its target."""
    return insights.agg(F.avg("est_lift_pct").alias("actual")).select(
        F.lit("Promo Lift %").alias("kpi"), "actual", F.lit(LIFT_TARGET_PCT).alias("target"),
        (F.col("actual") >= LIFT_TARGET_PCT).alias("met"))


def kpi_summary(insights: DataFrame) -> DataFrame:
    """Dashboard headline row over the segment insights."""
    return insights.agg(
        F.sum("size").cast("bigint").alias("total_customers"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("net_benefit").alias("total_net_benefit"),
        F.max("overall_roi_pct").alias("overall_roi_pct"),
        F.count(F.lit(1)).alias("n_segments"))


def cluster_profiles(matrix: DataFrame, segments: DataFrame, features: list[str]) -> DataFrame:
    """Size and mean of each numeric feature per segment (long form)."""
    rows = matrix.join(segments.select("customer_id", "cluster"), "customer_id")
    stacked = rows.select("cluster", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features])))
    means = stacked.groupBy("cluster", "feature").agg(F.avg("x").alias("mean"))
    sizes = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return means.join(sizes, "cluster").select(F.col("cluster").cast("int"), "feature", "mean", "size")


RADAR_FEATURES = ["size", "pct_of_total", "total_revenue", "avg_revenue_per_customer", "avg_clv_score",
                  "avg_frequency", "avg_recency_days", "avg_promo_sensitivity"]


def segment_radar_profile(insights: DataFrame, features: list[str] = RADAR_FEATURES) -> DataFrame:
    """Per segment and feature: the value and the value divided by the segment's largest
    absolute feature value (1 when all are 0), the scale of the segment radar chart."""
    stacked = insights.select("cluster", "profile_name", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])))
    peak = F.greatest(*[F.abs(F.col(c).cast("double")) for c in features])
    scale = insights.select("cluster", F.when(peak == 0, F.lit(1.0)).otherwise(peak).alias("_peak"))
    return (stacked.join(scale, "cluster")
            .select("cluster", "profile_name", "feature", "value", (F.col("value") / F.col("_peak")).alias("scaled")))


def segment_profile_table(matrix: DataFrame, segments: DataFrame, insights: DataFrame,
                          features: list[str]) -> DataFrame:
    """One row per segment: its profile name ('Unknown' when missing), size and feature means.

    The long per-feature means are pivoted with the feature list given, so
    the pivot needs no extra pass to find its columns.
    """
    long = cluster_profiles(matrix, segments, features)
    wide = long.groupBy("cluster", "size").pivot("feature", features).agg(F.first("mean"))
    names = insights.select(F.col("cluster").cast("int"), "profile_name")
    return (wide.join(names, "cluster", "left")
            .select("cluster", F.coalesce(F.col("profile_name"), F.lit("Unknown")).alias("profile_name"),
                    "size", *features))
