"""Numbers for documents, and their other columns kept out of an operator's way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.ordering import with_global_position


OTHERS = "_others"


def set_aside(docs: DataFrame, needed: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """The needed columns, and all others in one, so that their names cannot clash with an operator's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in needed]
    return docs.select(*needed, F.struct(*others, F.lit(None).cast("int").alias("_none")).alias(OTHERS))


def brought_back(found: DataFrame, columns: list[str], added: list[str] | None = None) -> DataFrame:
    """``columns`` as they were before ``set_aside``, then ``added``, which take the place of columns of their names."""
    added, others = added or [], found.schema[OTHERS].dataType.names
    return found.select(*[F.col(OTHERS)[c].alias(c) if c in others else F.col(c) for c in columns if c not in added], *added)


def number_documents(docs: DataFrame, name: str = "_row") -> DataFrame:
    """Add ``name``: doc_id itself where ids are unique, else places in the order of doc_id and text.

    With repeated or missing ids every row counts as a document of its own;
    rows without id come first.
    """
    clashes = docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").limit(1).count()
    if not clashes:
        return docs.withColumn(name, F.col("doc_id").cast("bigint"))
    return with_global_position(docs, [F.col("doc_id").asc_nulls_first(), F.col("text")], name)
