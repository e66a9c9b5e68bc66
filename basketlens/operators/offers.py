"""The promotion that fits each customer best."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import norm_text
from basketlens.operators.purchases import current_promotions, promo_product_explode


def next_best_offer(recommendations: DataFrame, promo_offers: DataFrame, members: DataFrame, current: DataFrame,
                    as_of: dt.date) -> DataFrame:
    """The running offer that covers a customer's recommended products best, with its number of products and points.

    ``recommendations`` has customer_id, product_id and rank (1 to 10),
    ``members`` customer_id and loyalty_tier.  A product of rank r is worth 11 - r
    points.  Offers are found through their products, so customers meet only
    offers that cover something recommended to them.  Offers for other tiers, and
    those used as often as allowed, are left out; ties go to the smaller promo_id.
    """
    running = promo_product_explode(promo_offers).filter(F.lit(as_of).between(F.col("start_date"), F.col("end_date")))
    terms = current_promotions(promo_offers).select(
        "promo_id", F.transform("target_loyalty_tiers", lambda t: norm_text(t)).alias("tiers"), "max_uses_per_customer")
    fits = (recommendations.join(running.select("promo_id", "product_id"), "product_id")
            .groupBy("customer_id", "promo_id")
            .agg(F.count("*").alias("n_products"), F.sum(11 - F.col("rank")).cast("bigint").alias("match_points")))
    used = (current.select("customer_id", F.upper(F.trim("promo_code_applied")).alias("promo_id"), "basket_id")
            .filter("promo_id <> ''").groupBy("customer_id", "promo_id").agg(F.count_distinct("basket_id").alias("uses")))
    tiers = members.select("customer_id", norm_text("loyalty_tier").alias("tier"))
    open_to = (fits.join(terms, "promo_id").join(tiers, "customer_id").join(used, ["customer_id", "promo_id"], "left")
               .filter(F.array_contains("tiers", F.col("tier")))
               .filter("max_uses_per_customer is null or coalesce(uses, 0) < max_uses_per_customer"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("match_points"), "promo_id")
    return (open_to.withColumn("_place", F.row_number().over(best)).filter("_place = 1")
            .select("customer_id", "promo_id", "n_products", "match_points"))
