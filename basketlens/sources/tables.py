"""Read the raw input tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketlens.config import bound_tasks
from basketlens.schema import raw_schema


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema.

    The schema is given, not inferred, so the scan reads only the columns a
    plan needs and filters on raw columns reach the Parquet reader.
    """
    bound_tasks(spark)
    return spark.read.schema(raw_schema(name)).parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` with the columns and types that its files hold, declared or not."""
    bound_tasks(spark)
    return spark.read.parquet(table_path(data_dir, name))


class RawTables:
    """Lazy accessors for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_raw(self.spark, self.data_dir, name)
