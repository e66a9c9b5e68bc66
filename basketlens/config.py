"""Session settings and the shared working folder for written tables.

Jobs write their result tables, models and checkpoints below one shared
folder.  On a cluster that folder is the one named by ``spark.checkpoint.dir``
(or ``spark.basketlens.workDir`` when a separate folder is wanted); it must
be reachable from every executor, so a machine-local default is used only
when Spark runs in local mode.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.basketlens.workDir"

# Settings every job relies on: UTC time, adaptive execution with skew
# handling, and Arrow for the few pandas-backed steps.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "basketlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Root of the shared folder for tables, models and stream checkpoints.

    Order: ``spark.basketlens.workDir``, then the checkpoint folder of the
    session.  Only a local-mode session may fall back to a fresh temporary
    folder, which is then also set as the checkpoint folder.
    """
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.basketlens.workDir) to a folder "
                "shared by all executors")
        base = tempfile.mkdtemp(prefix="basketlens-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    spark.conf.set(WORK_DIR_CONF, base)
    return base


def work_path(spark: SparkSession, *parts: str) -> str:
    """Path below the shared folder, e.g. ``work_path(spark, 'tables', 'rfm')``."""
    return os.path.join(work_dir(spark), "basketlens", *parts)


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return work_path(spark, "runs", uuid.uuid4().hex, *parts)


def state_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Place below the shared folder for what jobs on ``data_dir`` keep from one run to the next."""
    source = os.path.basename(data_dir.rstrip("/")) + "-" + hashlib.sha256(data_dir.encode()).hexdigest()[:12]
    return work_path(spark, "state", source, *parts)


def write_table(df: DataFrame, spark: SparkSession, name: str, *,
                partition_by: list[str] | None = None, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of a Parquet table and read it back.

    Reading back cuts the lineage: later steps start from the stored files,
    so a lost executor costs a re-read rather than a recomputation.  Earlier
    versions stay for DataFrames that still read them.  With ``path`` the
    table is written there instead, replacing what it held.  Rows of one
    partition value are brought together, so each gets few files.
    """
    target = path or work_path(spark, "tables", name, f"version-{time.time_ns()}-{uuid.uuid4().hex[:8]}")
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


SHUFFLE_PARTS, READ_BYTES = 200, 32 << 20


def bound_tasks(spark: SparkSession) -> None:
    """Let tasks become more, not larger, as tables grow; finer settings of the session stay.

    With a fixed number of shuffle partitions each task sorts a fixed share of a
    table.  Adaptive execution starts from many partitions instead, and joins
    neighbours until a task has enough to do.  Files are read in smaller pieces,
    as the newest row of each key is first sought within a piece.
    """
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if spark.conf.get(first, None) is None:
        spark.conf.set(first, str(max(SHUFFLE_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    read = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(read) == "134217728b":    # Spark's default
        spark.conf.set(read, str(READ_BYTES))


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's checkpoint folder (never local)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_scratch(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write an intermediate table to a fresh folder of this run and read it back.

    Each call gets its own folder, so a job that stages the same step twice
    never overwrites files that an earlier DataFrame still reads.
    """
    return write_table(df, spark, name, path=run_path(spark, name))


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Jobs that start here hand rows to Python in batches of about ``size`` bytes, for rows that hold whole blocks."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(size))
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


_SHIPPED: dict[str, set] = {}


def ship_code(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable by the executors' Python workers.

    Steps that run Python on executors (pandas UDFs, the REST data source,
    the factorisation blocks) import this package there.  The package is
    zipped on the driver and added with ``addPyFile`` once per application.
    """
    import zipfile

    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    app = spark.sparkContext.applicationId
    done = _SHIPPED.setdefault(app, set())
    if package_dir in done:
        return
    name = os.path.basename(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(target)
    done.add(package_dir)
