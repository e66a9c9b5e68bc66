"""Current rows of the raw master and transaction tables.

Raw tables arrive with replayed copies and later revisions.  Every job
works on the *current* rows: per key the row of the latest arrival or
revision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.config import write_scratch
from basketlens.functions.columns import norm_text, parse_date_any


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str,
                   tie_cols: list[str] | None = None) -> DataFrame:
    """Keep per key the row with the greatest ``order_col``.

    ``row_number() = 1`` over a window lets Spark insert a per-partition
    group limit before the shuffle, so only one candidate per key and input
    partition crosses the network.  Keys are near-unique identifiers, so no
    single key can be hot.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(order_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in (tie_cols or [])]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_purchases(purchases: DataFrame) -> DataFrame:
    """One row per transaction_id: the row with the greatest ingested_at.

    Replayed copies share ingested_at and are identical, so the choice is
    unique; corrections arrive later and replace the original.  Nothing else
    is filtered or changed.
    """
    return latest_per_key(purchases, "transaction_id", "ingested_at")


def latest_shoppers(shoppers: DataFrame) -> DataFrame:
    """One row per customer_id: its latest version by updated_at."""
    return latest_per_key(shoppers, "customer_id", "updated_at")


def product_categories(catalogue: DataFrame) -> DataFrame:
    """product_id with its category trimmed and lower-cased (null stays null)."""
    return catalogue.select("product_id", norm_text("category").alias("category"))


def current_promotions(promo_offers: DataFrame) -> DataFrame:
    """One row per promo_id: the revision with the greatest published_at."""
    return latest_per_key(promo_offers, "promo_id", "published_at")


def promo_product_explode(promo_offers: DataFrame) -> DataFrame:
    """One row per (promo_id, eligible product) of the current promotion revisions.

    Product ids are trimmed; empty and null entries give no row.  Dates are
    parsed from ``yyyy-MM-dd`` text (bad text gives null); reversed ranges
    are kept as they are.  discount_pct is the percentage as a fraction.
    """
    cur = current_promotions(promo_offers)
    exploded = cur.select(
        "promo_id",
        F.explode(F.col("eligible_products")).alias("raw_product"),
        (F.col("discount_value") / 100.0).alias("discount_pct"),
        parse_date_any("start_date", ("yyyy-MM-dd",)).alias("start_date"),
        parse_date_any("end_date", ("yyyy-MM-dd",)).alias("end_date"),
        "published_at",
    ).withColumn("product_id", F.trim("raw_product"))
    return (exploded.filter(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
            .select("promo_id", "product_id", "discount_pct", "start_date", "end_date", "published_at")
            .dropDuplicates(["promo_id", "product_id"]))


def last_promo_per_product(promos: DataFrame) -> DataFrame:
    """Per product the promotion row with the greatest published_at (then promo_id)."""
    return latest_per_key(promos, "product_id", "published_at", ["promo_id"])


def is_promo_flag(code_col: str = "promo_code_applied"):
    """1 when a promotion code was applied (non-empty after trimming), else 0."""
    code = F.trim(F.col(code_col))
    return F.when(code.isNotNull() & (code != ""), 1).otherwise(0)


def purchases_with_customers(current: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Attach the latest customer attributes and a promotion flag to each purchase.

    A left join on the exact customer_id keeps purchases of unknown or null
    customers; the customer side has one row per id, so no purchase repeats.
    That side is stored first, which lets Spark split the purchases of a hot
    customer over several tasks.  Purchases without customer get a key of
    their own each, which no customer has, so they spread out as well.
    """
    cust = latest_shoppers(shoppers).select(
        F.col("customer_id").alias("_key"), norm_text("region").alias("region"), "age", "loyalty_tier", "income_bracket")
    cust = write_scratch(cust, current.sparkSession, "latest-customers")
    key = F.coalesce("customer_id", F.concat(F.lit("\u0000"), F.coalesce("transaction_id", F.lit(""))))
    return (current.withColumn("_key", key).join(cust, "_key", "left")
            .select("transaction_id", "customer_id", "product_id", "date", "amount", "channel",
                    "region", "age", "loyalty_tier", "income_bracket",
                    is_promo_flag().alias("is_promo")))
