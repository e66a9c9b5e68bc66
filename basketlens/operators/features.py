"""Customer features: recency, frequency, spend, lifetime value, promotion
sensitivity, category and channel mix, and the feature matrices built from them.

Every feature is an aggregate keyed by customer_id, so all of them shuffle
on the same key; the matrices fold them into as few aggregations as the
definitions allow and join the results on customer_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import norm_text
from basketlens.functions.ordering import with_global_position
from basketlens.operators.purchases import (
    last_promo_per_product, latest_shoppers, product_categories, promo_product_explode)
from basketlens.schema import CATEGORIES, CHANNELS, LOYALTY_TIERS

FIXED_REFERENCE_DATE = dt.date(2024, 1, 1)


def _with_customer(current: DataFrame) -> DataFrame:
    return current.filter(F.col("customer_id").isNotNull())


def _rfm_aggs(ref: Column) -> list[Column]:
    return [
        F.datediff(ref, F.max("date")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("monetary"),
        F.avg("amount").alias("avg_order_value"),
        F.max("amount").alias("max_basket_size"),
    ]


def rfm_fixed(current: DataFrame, reference_date: dt.date = FIXED_REFERENCE_DATE) -> DataFrame:
    """Recency (days to a fixed reference date), frequency and spend per customer."""
    return _with_customer(current).groupBy("customer_id").agg(*_rfm_aggs(F.lit(reference_date)))


def rfm_for_period(current: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """RFM over purchases dated start..end with reference date end + 1 day.

    The filter on ``year_month`` lets a table partitioned by month skip
    every partition outside the range (the partition of rows without a
    month is read too, since such rows may still carry a date); the filter
    on ``date`` is exact.
    """
    months = (F.col("year_month").between(start.strftime("%Y-%m"), end.strftime("%Y-%m"))
              | F.col("year_month").isNull())
    rows = _with_customer(current).filter(months & F.col("date").between(F.lit(start), F.lit(end)))
    return rows.groupBy("customer_id").agg(*_rfm_aggs(F.lit(end + dt.timedelta(days=1))))


def rfm_snapshot(current: DataFrame, stage=None) -> DataFrame:
    """RFM against the latest purchase date of the data.

    The snapshot date is a scalar subquery over the per-customer aggregate;
    ``stage`` may persist that aggregate so the subquery reads it instead of
    recomputing the purchases.
    """
    per = _with_customer(current).groupBy("customer_id").agg(
        F.max("date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("monetary"))
    if stage is not None:
        per = stage(per)
    snapshot = per.select(F.max("last_purchase")).scalar()
    return per.select(
        "customer_id", "last_purchase",
        F.datediff(snapshot, F.col("last_purchase")).alias("recency_days"),
        "frequency", "monetary",
        (F.col("monetary") / F.col("frequency")).alias("avg_order_value"))


def clv_proxy(rfm: DataFrame) -> DataFrame:
    """Unbounded lifetime-value proxy: frequency x average order value / 100."""
    return rfm.select("customer_id", "frequency", "avg_order_value",
                      (F.col("frequency") * F.col("avg_order_value") / 100.0).alias("clv_score"))


def clv_scaled(snapshot_rfm: DataFrame) -> DataFrame:
    """Lifetime-value score from spend and purchase rate, min-max scaled to [0, 1).

    purchase_rate = frequency / recency (recency 0 counts as 1);
    raw = aov x frequency x ln(1 + rate).  The global min and max are scalar
    subqueries, so the scaling needs no join and no driver round trip.
    """
    rate = F.col("frequency") / F.when(F.col("recency_days") == 0, F.lit(1)).otherwise(F.col("recency_days"))
    with_raw = snapshot_rfm.withColumn(
        "_raw", F.col("avg_order_value") * F.col("frequency") * F.log1p(rate))
    lo = with_raw.select(F.min("_raw")).scalar()
    hi = with_raw.select(F.max("_raw")).scalar()
    return with_raw.select(
        "customer_id", "recency_days", "frequency", "monetary", "avg_order_value",
        ((F.col("_raw") - lo) / (hi - lo + F.lit(1e-9))).alias("clv_score"))


def _promo_match(purchases: DataFrame, promos: DataFrame) -> DataFrame:
    """Left range join: purchase x promotion rows of its product valid on its date.

    The promotion rows are one per (promotion, product) of a fixed catalogue,
    so Spark's size check normally broadcasts them; the equality on
    product_id keeps the join a hash join with the date range as residual.
    """
    p = promos.select(F.col("product_id").alias("_pp"), F.col("promo_id").alias("_promo"),
                      F.col("start_date").alias("_s"), F.col("end_date").alias("_e"))
    cond = ((purchases["product_id"] == p["_pp"])
            & (purchases["date"] >= p["_s"]) & (purchases["date"] <= p["_e"]))
    return purchases.join(p, cond, "left")


def promo_match_counts(current: DataFrame, promos: DataFrame) -> DataFrame:
    """Per purchase of a known customer: the number of promotion rows it falls in."""
    rows = _with_customer(current).select("transaction_id", "customer_id", "product_id", "date")
    return (_promo_match(rows, promos)
            .groupBy("transaction_id")
            .agg(F.any_value("customer_id").alias("customer_id"),
                 F.count("_promo").alias("n_promos")))


def _sensitivity(per_purchase: DataFrame) -> DataFrame:
    """Fan-out counting: a purchase in k promotions counts k times (1 when none)."""
    return per_purchase.groupBy("customer_id").agg(
        F.sum("n_promos").cast("bigint").alias("promo_purchases"),
        F.sum(F.greatest(F.col("n_promos"), F.lit(1))).cast("bigint").alias("total_purchases"),
    ).withColumn("promo_sensitivity_score", F.col("promo_purchases") / F.col("total_purchases"))


def promo_sensitivity_overlap(current: DataFrame, promo_offers: DataFrame) -> DataFrame:
    """Share of purchases made on promotion, once per overlapping promotion."""
    return _sensitivity(promo_match_counts(current, promo_product_explode(promo_offers)))


def promo_sensitivity_last(current: DataFrame, promo_offers: DataFrame) -> DataFrame:
    """Share of purchases made during the latest promotion of their product."""
    last = last_promo_per_product(promo_product_explode(promo_offers))
    return _sensitivity(promo_match_counts(current, last))


def _category_col(current: DataFrame, catalogue: DataFrame) -> DataFrame:
    cats = product_categories(catalogue).withColumnRenamed("product_id", "_cp")
    return current.join(cats, current["product_id"] == cats["_cp"], "left").drop("_cp")


def _category_spend_aggs(prefix: str = "spend_") -> list[Column]:
    return [F.coalesce(F.sum(F.when(F.col("category") == c, F.col("amount"))), F.lit(0.0)).alias(prefix + c)
            for c in CATEGORIES]


def category_spend(current: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Absolute spend per customer in each of the five product categories."""
    rows = _category_col(_with_customer(current), catalogue)
    return rows.groupBy("customer_id").agg(*_category_spend_aggs())


def _affinity_from_spend(df: DataFrame) -> list[Column]:
    total = sum((F.col("spend_" + c) for c in CATEGORIES), F.lit(0.0))
    return [(F.col("spend_" + c) / (total + F.lit(1e-9))).alias("spend_pct_" + c) for c in CATEGORIES]


def category_affinity(current: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Share of spend per customer in each of the five categories."""
    spend = category_spend(current, catalogue)
    return spend.select("customer_id", *_affinity_from_spend(spend))


def channel_column(name: str) -> str:
    return "channel_" + name.replace("-", "_")


def _channel_aggs() -> list[Column]:
    ch = norm_text("channel")
    return [F.count_if(ch == c).alias(channel_column(c)) for c in CHANNELS]


def channel_counts(current: DataFrame) -> DataFrame:
    """Purchases per customer in each sales channel (case and blanks ignored)."""
    return _with_customer(current).groupBy("customer_id").agg(*_channel_aggs())


def preferred_channel(counts: DataFrame) -> DataFrame:
    """Most used channel per customer; alphabetically smallest on ties; null if none."""
    ranked = F.sort_array(F.array(*[
        F.struct((-F.col(channel_column(c))).alias("neg"), F.lit(c).alias("name"))
        for c in CHANNELS]))
    best = ranked.getItem(0)
    n = -best.getField("neg")
    return counts.select(
        "customer_id",
        F.when(n > 0, best.getField("name")).alias("preferred_channel"),
        n.cast("bigint").alias("n_purchases_in_channel"))


def basket_stats(current: DataFrame) -> DataFrame:
    """Mean purchase amount and number of distinct purchase days per customer."""
    return _with_customer(current).groupBy("customer_id").agg(
        F.avg("amount").alias("avg_basket"),
        F.count_distinct("date").alias("n_purchase_days"))


def loyalty_score(c: str = "loyalty_tier") -> Column:
    """Ordinal of the stored tier: bronze 1 ... platinum 4, anything else null."""
    mapping = F.create_map(*[x for i, t in enumerate(LOYALTY_TIERS) for x in (F.lit(t), F.lit(i + 1))])
    return mapping[F.col(c)].cast("int")


MATRIX_ALL_FEATURES = (
    ["recency_days", "frequency", "monetary", "avg_order_value", "max_basket_size",
     "clv_score", "promo_sensitivity_score"]
    + ["spend_pct_" + c for c in CATEGORIES]
    + [channel_column(c) for c in CHANNELS])


def feature_matrix_all(current: DataFrame, shoppers: DataFrame, catalogue: DataFrame,
                       promo_offers: DataFrame) -> DataFrame:
    """One feature row per shopper (latest version), with or without purchases.

    All purchase features come out of one aggregation by customer_id: each
    current purchase first gets its category (catalogue join) and its number
    of overlapping promotions (range join, grouped per transaction, which
    keeps the partitioning of the de-duplication), then RFM, CLV proxy,
    promotion fan-out counts, category spend and channel counts are folded
    into a single pass.  Missing values become 0; loyalty_score is left null
    for unknown tiers.
    """
    promos = promo_product_explode(promo_offers)
    rows = _with_customer(current).select(
        "transaction_id", "customer_id", "product_id", "date", "amount", "channel")
    per_txn = (_promo_match(rows, promos)
               .groupBy("transaction_id")
               .agg(*[F.any_value(c).alias(c) for c in ("customer_id", "product_id", "date", "amount", "channel")],
                    F.count("_promo").alias("n_promos")))
    per_txn = _category_col(per_txn, catalogue)
    agg = per_txn.groupBy("customer_id").agg(
        *_rfm_aggs(F.lit(FIXED_REFERENCE_DATE)),
        F.sum("n_promos").alias("_promo_rows"),
        F.sum(F.greatest(F.col("n_promos"), F.lit(1))).alias("_all_rows"),
        *_category_spend_aggs(),
        *_channel_aggs())
    feats = agg.select(
        "customer_id", "recency_days", "frequency", "monetary", "avg_order_value", "max_basket_size",
        (F.col("frequency") * F.col("avg_order_value") / 100.0).alias("clv_score"),
        (F.col("_promo_rows") / F.col("_all_rows")).alias("promo_sensitivity_score"),
        *_affinity_from_spend(agg),
        *[channel_column(c) for c in CHANNELS])
    base = latest_shoppers(shoppers).select("customer_id", "region", "age", "loyalty_tier", "income_bracket")
    out = base.join(feats, "customer_id", "left")
    fills = {c: 0 for c in MATRIX_ALL_FEATURES}
    return out.fillna(fills).select(
        "customer_id", "region", "age", "loyalty_tier", "income_bracket",
        F.col("recency_days").cast("int"), F.col("frequency").cast("bigint"),
        *[F.col(c).cast("double") for c in ("monetary", "avg_order_value", "max_basket_size",
                                             "clv_score", "promo_sensitivity_score")],
        *[F.col("spend_pct_" + c).cast("double") for c in CATEGORIES],
        *[F.col(channel_column(c)).cast("bigint") for c in CHANNELS],
        loyalty_score().alias("loyalty_score"))


def region_codes(shoppers: DataFrame) -> DataFrame:
    """0-based alphabetical code of each distinct normalised region."""
    regions = shoppers.select(norm_text("region").alias("region")).filter(F.col("region").isNotNull()).distinct()
    return regions.select("region", (F.dense_rank().over(Window.orderBy("region")) - 1).alias("region_code"))


def feature_matrix_active(current: DataFrame, shoppers: DataFrame, catalogue: DataFrame,
                          promo_offers: DataFrame, stage=None) -> DataFrame:
    """One feature row per customer with current purchases.

    Snapshot RFM with scaled CLV, last-wins promotion sensitivity, basket
    figures, age and region code of the latest shopper version, and absolute
    category spend.  Every remaining null becomes 0.

    All purchase figures come from one aggregation by customer (after the
    catalogue join and the last-promotion range join, grouped per
    transaction on the de-duplication's partitioning).  ``stage`` may
    persist that per-customer result (for example as a written table), so
    the snapshot date and the CLV min and max, scalar subqueries over it,
    read the small table instead of recomputing the purchases.
    """
    last = last_promo_per_product(promo_product_explode(promo_offers))
    rows = _with_customer(current).select("transaction_id", "customer_id", "product_id", "date", "amount")
    per_txn = (_promo_match(rows, last)
               .groupBy("transaction_id")
               .agg(*[F.any_value(c).alias(c) for c in ("customer_id", "product_id", "date", "amount")],
                    F.count("_promo").alias("n_promos")))
    per_txn = _category_col(per_txn, catalogue)
    base = per_txn.groupBy("customer_id").agg(
        F.max("date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("monetary"),
        F.avg("amount").alias("avg_basket"),
        F.count_distinct("date").alias("n_purchase_days"),
        F.sum("n_promos").cast("bigint").alias("promo_purchases"),
        *_category_spend_aggs())
    if stage is not None:
        base = stage(base)
    snapshot = base.select(F.max("last_purchase")).scalar()
    rfm = base.select("*", F.datediff(snapshot, F.col("last_purchase")).alias("recency_days"),
                      (F.col("monetary") / F.col("frequency")).alias("avg_order_value"))
    clv = clv_scaled(rfm)
    cust = latest_shoppers(shoppers).select("customer_id", "age", norm_text("region").alias("region"))
    codes = region_codes(shoppers)
    cust = (cust.join(codes, "region", "left")
            .select("customer_id", "age",
                    F.when(F.col("region").isNull(), F.lit(-1)).otherwise(F.col("region_code")).alias("region_code")))
    out = (rfm.select("customer_id", "promo_purchases", F.col("frequency").alias("total_purchases"),
                      (F.col("promo_purchases") / F.col("frequency")).alias("promo_sensitivity_score"),
                      "avg_basket", "n_purchase_days", *["spend_" + c for c in CATEGORIES])
           .join(clv, "customer_id")
           .join(cust, "customer_id", "left"))
    cols = ["recency_days", "frequency", "monetary", "avg_order_value", "clv_score",
            "promo_purchases", "total_purchases", "promo_sensitivity_score", "avg_basket",
            "n_purchase_days", "age", "region_code"] + ["spend_" + c for c in CATEGORIES]
    types = {"recency_days": "int", "frequency": "bigint", "promo_purchases": "bigint",
             "total_purchases": "bigint", "n_purchase_days": "bigint", "age": "int", "region_code": "int"}
    return out.fillna(0, subset=cols).select(
        "customer_id", *[F.col(c).cast(types.get(c, "double")) for c in cols])


def customer_sample(matrix: DataFrame, n: int = 200000, seed: int = 42, customers: DataFrame | None = None) -> DataFrame:
    """Reproducible sample of n customers, chosen by a seeded hash of customer_id.

    ``customers`` may name all customers of the matrix, so that the sample is
    drawn before the features are computed, and they are computed only once.

    The order depends on seed and customer_id only, so the sample is the
    same under any partitioning and a sample of n is a prefix of n + 1.
    """
    ids = (matrix if customers is None else customers).select("customer_id").distinct()
    order = [F.xxhash64(F.lit(seed), F.col("customer_id")), F.col("customer_id")]
    chosen = with_global_position(ids, order).filter(F.col("position") <= n)
    return (matrix.join(chosen, "customer_id", "left_semi")
            .select("customer_id", "recency_days", "frequency", "monetary", "clv_score",
                    "promo_sensitivity_score"))


def top_active_customers(current: DataFrame, n: int = 100000) -> DataFrame:
    """The n customers with most current purchases, ranked (ties by id)."""
    counts = _with_customer(current).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_purchases"))
    placed = with_global_position(counts, [F.col("n_purchases").desc(), F.col("customer_id")], "rank")
    return placed.filter(F.col("rank") <= n).select("customer_id", "n_purchases", F.col("rank").cast("int").alias("rank"))
