"""What purchases say about products and shoppers together: pairs in baskets, measured promotions,
retention by first month, and rows that cannot be trusted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.purchases import promo_product_explode

# Why a purchase is set aside, in the order in which reasons are listed.
REASONS = ["missing_customer", "missing_product", "missing_date", "missing_amount", "unknown_customer", "unknown_product",
           "impossible_date"]


def products_bought_together(current: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, with support, both confidences and lift.

    Returns are left out.  A basket becomes one sorted list of its products,
    never longer than the catalogue, and each product meets those after it in
    the list; pairs are counted within tasks before they are shuffled.
    """
    lines = current.filter("product_id is not null and (quantity is null or quantity >= 0)")
    baskets = lines.groupBy("basket_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    total = baskets.select(F.count("*")).scalar()
    firsts = baskets.filter(F.size("products") > 1).select("products", F.posexplode("products").alias("i", "product_a"))
    pairs = (firsts.select("product_a", F.explode(F.slice("products", F.col("i") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets")))
    return (pairs.join(single.toDF("product_a", "_a"), "product_a").join(single.toDF("product_b", "_b"), "product_b")
            .select("product_a", "product_b", "baskets", (F.col("baskets") / total).alias("support"),
                    (F.col("baskets") / F.col("_a")).alias("confidence_ab"),
                    (F.col("baskets") / F.col("_b")).alias("confidence_ba"),
                    (F.col("baskets") / F.col("_a") * total / F.col("_b")).alias("lift")))


def promotion_performance(current: DataFrame, promo_offers: DataFrame, baseline_days: int = 28,
                          target_pct: float = 15.0) -> DataFrame:
    """Sales of each promotion's products while it ran, against their sales in the weeks before.

    Sales are added up by product and day into running totals.  The totals at
    the ends of a period give its sales, so no purchase meets a promotion row
    by row, however many promotions a product has.  Amounts are exact to six
    decimals.  ``redemptions`` counts the baskets that used the code.
    """
    offers = promo_product_explode(promo_offers).filter("start_date <= end_date")
    sales = current.groupBy("product_id", F.col("date").alias("day")).agg(
        F.sum(F.col("amount").cast("decimal(20,6)")).alias("amount"))
    # What a total counts for: sales while it ran, and before.
    ends = F.array(*[F.struct(day.alias("day"), F.lit(during).alias("during"), F.lit(before).alias("before"))
                     for day, during, before in ((F.col("end_date"), 1, 0), (F.date_sub("start_date", 1), -1, 1),
                                                 (F.date_sub("start_date", baseline_days + 1), 0, -1))])
    asked = offers.select("product_id", "promo_id", F.inline(ends))
    so_far = Window.partitionBy("product_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (sales.filter("day is not null").unionByName(asked, allowMissingColumns=True)
              .withColumn("total", F.coalesce(F.sum("amount").over(so_far), F.lit(0))).filter("promo_id is not null"))
    sums = totals.groupBy("promo_id").agg(*[F.sum(F.col("total") * F.col(c)).cast("double").alias(c) for c in ("during", "before")])
    code = F.upper(F.trim("promo_code_applied"))
    used = current.groupBy(code.alias("promo_id")).agg(F.count_distinct("basket_id").alias("redemptions"))
    days = F.datediff("end_date", "start_date") + 1
    periods = offers.select("promo_id", days.alias("days")).distinct()
    lift = 100 * (F.col("promo_revenue") - F.col("baseline_revenue")) / F.col("baseline_revenue")
    return (periods.join(sums, "promo_id").join(used, "promo_id", "left")
            .select("promo_id", "days", F.col("during").alias("promo_revenue"),
                    (F.col("before") * F.col("days") / baseline_days).alias("baseline_revenue"),
                    F.coalesce("redemptions", F.lit(0)).alias("redemptions"))
            .withColumn("lift_pct", F.when(F.col("baseline_revenue") > 0, lift))
            .select("promo_id", "days", "promo_revenue", "baseline_revenue", "lift_pct",
                    (F.col("lift_pct") >= target_pct).alias("meets_target"), "redemptions"))


def retention_cohorts(current: DataFrame, year: int = 2023) -> DataFrame:
    """Share of the customers who first bought in a month that bought again in each month after it.

    A customer's months are the bits of one number, so at most 4,095 rows of
    counts are left after one aggregation.
    """
    dated = current.filter(F.col("customer_id").isNotNull() & F.col("date").between(
        F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
    months = dated.groupBy("customer_id").agg(F.bit_or(F.expr("shiftleft(1, month(date) - 1)")).alias("months"))
    alike = months.groupBy("months").agg(F.count("*").alias("n"))
    first = F.expr("cast(log2(months & -months) as int)")
    since = alike.select("n", "months", first.alias("first"), F.explode(F.sequence(F.lit(0), 11 - first)).alias("months_since"))
    bought = F.expr("shiftright(months, first + months_since) & 1")
    return (since.groupBy("first", "months_since")
            .agg(F.sum("n").alias("cohort_size"), F.sum(F.col("n") * bought).alias("active"))
            .select(F.format_string(f"{year}-%02d", F.col("first") + 1).alias("cohort_month"), "months_since", "cohort_size",
                    "active", (100 * F.col("active") / F.col("cohort_size")).alias("retention_pct")))


def with_reasons(current: DataFrame, shoppers: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Current purchases with ``reasons``: all faults of a row, an empty list if it can be trusted.

    Ids are compared exactly with the master tables, whose ids are made unique
    first; Spark splits the purchases of a hot customer over several tasks.
    """
    customers = shoppers.select(F.col("customer_id").alias("_c")).filter("_c is not null").distinct()
    products = catalogue.select(F.col("product_id").alias("_p")).filter("_p is not null").distinct()
    joined = current.join(customers, F.col("customer_id") == F.col("_c"), "left").join(
        products, F.col("product_id") == F.col("_p"), "left")
    odd_date = (F.col("date") == F.lit(dt.date(1970, 1, 1))) | (F.col("date") > F.to_date("ingested_at"))
    holds = [F.col(c).isNull() for c in ("customer_id", "product_id", "date", "amount")] + [
        F.col("customer_id").isNotNull() & F.col("_c").isNull(), F.col("product_id").isNotNull() & F.col("_p").isNull(), odd_date]
    reasons = F.array_compact(F.array(*[F.when(x, F.lit(name)) for name, x in zip(REASONS, holds)]))
    return joined.select(*current.columns, reasons.alias("reasons"))
