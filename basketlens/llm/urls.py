"""URL filter: written rules first, then a logistic regression on character n-grams.

A rule names a host and the start of a path and covers the host's subdomains.
URLs that no rule covers are judged by a model of hashed n-grams of host and
path, trained on a small table of labelled URLs.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.config import ship_code

FEATURES = 1 << 16

# Verdict, host and start of the path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct of rule and verdict of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def ngram_features(host: str, path: str) -> np.ndarray:
    """Hashed n-grams of three to five characters; those of host and path are kept apart."""
    found = []
    for text, seed in ((f"^{host}$", 1), (f"^{path}$", 2)):
        signs = np.frombuffer(text.encode(), np.uint8).astype(np.uint64)
        for n in (3, 4, 5):
            count = max(len(signs) - n + 1, 0)
            code = np.full(count, seed * 8 + n, np.uint64)
            for k in range(n):
                code = code * np.uint64(1_000_003) + signs[k:k + count]
            found.append((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48))
    return np.unique(np.concatenate(found)).astype(np.int64)


def train(labelled: pd.DataFrame, steps: int = 60, rate: float = 0.5) -> np.ndarray:
    """Weights and, last, the bias of a logistic regression for ``blocked``, by gradient descent."""
    weights = np.zeros(FEATURES + 1)
    if labelled.empty:
        return weights
    rows = [np.append(ngram_features(h, p), FEATURES) for h, p in zip(labelled["host"], labelled["path"])]
    size = np.array([len(r) for r in rows])
    flat, first = np.concatenate(rows), np.cumsum(size) - size
    truth = labelled["blocked"].to_numpy(float)
    squared = np.full_like(weights, 1e-8)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.add.reduceat(weights[flat], first) / np.sqrt(size)))
        gradient = np.bincount(flat, np.repeat((truth - p) / np.sqrt(size), size), FEATURES + 1) / len(rows) - 1e-5 * weights
        squared += gradient ** 2
        weights += rate * gradient / np.sqrt(squared)
    return weights


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``pages`` with host, path, rule, p_blocked and verdict (allow or block).

    ``pages`` needs url and keeps its other columns; ``labelled`` (host, path,
    blocked) is a small table that fits the driver.  The verdict is that of
    the longest rule that fits, else block if the model's probability is at
    least one half; without labelled rows the model allows.  A URL that is null
    or has no ``://`` has an empty host and path and is judged like any other.
    """
    spark = pages.sparkSession
    ship_code(spark)
    shared = spark.sparkContext.broadcast(train(labelled.select("host", "path", "blocked").toPandas()))

    @F.pandas_udf("double")
    def blocked(host: pd.Series, path: pd.Series) -> pd.Series:
        weights = shared.value
        sums = [(weights[f].sum() + weights[-1]) / np.sqrt(len(f) + 1) for f in map(ngram_features, host, path)]
        return pd.Series(1 / (1 + np.exp(-np.array(sums))))

    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    found = pages.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    return found.withColumn("p_blocked", blocked("host", "path")).withColumns({
        "rule": F.col("_rule.rule"),
        "verdict": F.coalesce("_rule.verdict", F.when(F.col("p_blocked") >= 0.5, "block").otherwise("allow"))}).drop("_rule")


def ruled_urls(pages: DataFrame, rules: list[tuple[str, str, str]], per_rule: int = 400) -> DataFrame:
    """A labelled table from the rules themselves: up to ``per_rule`` distinct URLs that each one decides."""
    host, path = host_and_path(F.col("url"))
    known = (pages.select(host.alias("host"), path.alias("path"))
             .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)).filter("_rule is not null"))
    parts = pages.sparkSession.createDataFrame([], "host string, path string, blocked boolean")
    for verdict, name, start in rules:
        part = (known.filter(F.col("_rule.rule") == name + start).select("host", "path").distinct()
                .orderBy(F.xxhash64("host", "path"), "host", "path").limit(per_rule)
                .withColumn("blocked", F.lit(verdict == "block")))
        parts = parts.unionByName(part)
    return parts


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet")).select("page_id", "url")
    found = judge_urls(pages, ruled_urls(pages, RULES), RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "p_blocked")
