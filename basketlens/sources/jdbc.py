"""Relational sources read through Spark's JDBC source, read-only and in parallel ranges."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")
# A writing statement can only begin the text or follow a bracket (as in WITH x AS (DELETE ...) or WITH ... ) DELETE).
WRITING = re.compile(r"(?:^|[()])\s*(?:insert|update|delete|merge|drop|alter|create|truncate|grant|revoke|replace\s+into|call|"
                     r"exec|execute|copy|attach|detach|vacuum|set)\b(?!\s*\()|\binto\b", re.I)


# Comments and quoted text, whichever begins first.
ASIDE = re.compile(r"--[^\n]*|/\*.*?\*/|'(?:[^']|'')*'|\"(?:[^\"]|\"\")*\"|`[^`]*`", re.S)
# Signs that some databases read as quotes or comments and others don't, so what they hide is not known here.
UNCLEAR = re.compile(r"/\*!|\\['\"]|\$\w*\$")


def _strip_sql(text: str) -> str:
    """The statement without comments and with empty quotes; refuses text whose quotes can be read in two ways."""
    body = ASIDE.sub(lambda m: " " if m[0][0] in "-/" else "''", text)
    if UNCLEAR.search(text) or re.search(r"/\*|[#'\"`]", body.replace("''", "")):
        raise ValueError("quotes or comments of the query are not clear")
    return body.strip()


def check_read_only(query: str) -> str:
    """Return a single SELECT (or WITH ... SELECT) statement unchanged; refuse anything that writes."""
    body = _strip_sql(query).rstrip(";").strip()
    if ";" in body:
        raise ValueError("only one statement may be read")
    if not re.match(r"^(select|with)\b", body, re.I) or WRITING.search(body):
        raise ValueError("only reading statements are allowed")
    return re.sub(r"[\s;]+$", "", query) if query.rstrip().endswith(";") else query


def check_table_name(name: str) -> str:
    if not IDENTIFIER.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def read_jdbc(spark: SparkSession, url: str, *, query: str | None = None, table: str | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int = 4, fetch_size: int = 10000, properties: dict | None = None) -> DataFrame:
    """Read a table or a read-only query, split into ``num_partitions`` ranges of a numeric column.

    The query is wrapped as a derived table so Spark can add the range
    predicates (and pushed-down filters) per partition; without bounds they
    are first read with one small MIN/MAX query.
    """
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query or table")
    source = f"({check_read_only(query)}) src" if query is not None else check_table_name(table)
    opts = {"url": url, "dbtable": source, "fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is not None:
        check_table_name(partition_column)
        if lower_bound is None or upper_bound is None:
            bounds = (spark.read.format("jdbc")
                      .options(**{**opts, "dbtable": f"(SELECT MIN({partition_column}) lo, MAX({partition_column}) hi "
                                                   f"FROM {source}) b"}).load().first())
            lower_bound, upper_bound = bounds[0], bounds[1]
        if lower_bound is not None:
            opts.update(partitionColumn=partition_column, lowerBound=str(lower_bound),
                        upperBound=str(upper_bound), numPartitions=str(num_partitions))
    return spark.read.format("jdbc").options(**opts).load()
