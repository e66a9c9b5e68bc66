"""Document fingerprints by one-permutation MinHash, written with SQL functions only.

A text's shingles (five words in a row) are hashed once.  The top bits of a
hash choose one of 128 bins, and each bin keeps its smallest hash.  An empty
bin takes the value of another bin, found by a probing order that depends
only on the bin, so that two texts with the same filled bins fill the gaps
alike.  The fingerprint stores the low eight bits of every bin; the share of
equal bytes, less what chance gives, estimates the Jaccard similarity of the
shingle sets.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BINS, BIN_BITS = 128, 7
SHINGLE_WORDS = 5
PROBES = 8
RANGE_BYTES = 64 << 20                   # text that one task puts in order

_REST = 63 - BIN_BITS                    # bits of a hash below the bin number
_EMPTY = (1 << _REST) - 1                # the rest of a bin that no shingle fell into
_LAST_BITS = 0x0101010101010101         # the last bit of every byte


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _is_empty(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_EMPTY)) == F.lit(_EMPTY)


def _bin_minima(words: Column) -> Column:
    """The smallest shingle hash of each bin, in bin order."""
    hashes = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))),
                         lambda i: F.shiftrightunsigned(F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))), 1))
    ends = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.shiftleft(b.cast("bigint"), _REST) + F.lit(_EMPTY))
    return _let(F.sort_array(F.concat(hashes, ends)), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (F.shiftright(x, _REST) != F.shiftright(F.get(s, i - 1), _REST))))


def _densify(minima: Column) -> Column:
    """Fill each empty bin from the first filled bin in its own probing order."""
    def probe(bin_number: Column, attempt: int) -> Column:
        value = F.get(minima, F.pmod(F.xxhash64(bin_number, F.lit(attempt)), F.lit(BINS)).cast("int"))
        return F.when(~_is_empty(value), value)

    def rest(filled: Column, bin_number: Column) -> Column:
        return F.array_min(F.transform(filled, lambda x: F.struct(
            F.xxhash64(bin_number, F.shiftright(x, _REST)).alias("rank"), x.alias("value"))))["value"]

    return _let(F.filter(minima, lambda x: ~_is_empty(x)), lambda filled: F.transform(
        minima, lambda x, i: F.when(~_is_empty(x), x).otherwise(
            F.coalesce(*(probe(i, a) for a in range(PROBES)), rest(filled, i)))))


def fingerprint(text: Column) -> Column:
    """The packed fingerprint of a text: an array of 16 longs with eight bins each.

    A null text counts as empty.  A text of fewer than five words, or none,
    is one shingle.  Equal texts have equal fingerprints.
    """
    def pack(values: Column) -> Column:
        byte = [F.shiftleft(F.get(values, F.lit(k)).bitwiseAND(F.lit(255)), 8 * k) for k in range(8)]
        out = byte[0]
        for b in byte[1:]:
            out = out.bitwiseOR(b)
        return out

    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    return _let(words, lambda w: _let(_bin_minima(w), lambda m: _let(_densify(m), lambda full: F.transform(
        F.sequence(F.lit(1), F.lit(BINS), F.lit(8)), lambda i: _let(F.slice(full, i, F.lit(8)), pack)))))


def as_text(packed: Column) -> Column:
    """A packed fingerprint as 256 hexadecimal digits."""
    return F.lower(F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of two packed fingerprints, corrected for chance matches."""
    def equal_bytes(x: Column) -> Column:
        for shift in (4, 2, 1):  # gathers every byte's bits in its last one
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.lit(8) - F.bit_count(x.bitwiseAND(F.lit(_LAST_BITS)))

    equal = F.aggregate(F.zip_with(a, b, lambda x, y: _let(x.bitwiseXOR(y), equal_bytes)), F.lit(0), lambda n, x: n + x)
    chance = 1 / 256
    return F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))


def with_next_row(df: DataFrame, key: str, tie: str, columns: list[str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Add ``next_<column>``: the value in the row that follows by descending ``key``; the first follows the last.

    Rows are sorted in key ranges, one task each.  The first row of every
    range is also placed at the end of the range before it, so the table is
    shuffled once and no range needs another.  A null key comes last.  There are
    enough ranges and tasks for about ``range_bytes`` of ``tie``, the text, in each.
    """
    order = F.coalesce(F.col(key), F.lit(-(1 << 63))).cast("double")
    size = df.agg(F.sum(F.octet_length(tie))).first()[0] or 0
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // range_bytes)
    n = 4 * tasks
    cuts = df.select(order.alias("_o")).approxQuantile("_o", [i / n for i in range(1, n)], 0.2 / n)
    ranges = Bucketizer(splits=[-float("inf"), *sorted({c for c in cuts if c > -9e18} | {0.0}), float("inf")],
                        inputCol="_o", outputCol="_range")
    keyed = ranges.transform(df.withColumn("_o", order))
    # One row per range: its largest key, and the range that it follows.
    heads = keyed.groupBy("_range").agg(F.max("_o").alias("_o")).orderBy(F.desc("_range")).collect()
    copies = df.sparkSession.createDataFrame(
        [(heads[i]["_o"], heads[i - 1]["_range"]) for i in range(len(heads))], "_o double, _to double")
    ends = keyed.join(F.broadcast(copies), "_o").withColumn("_range", F.col("_to")).drop("_to").withColumn("_end", F.lit(1))
    rows = keyed.withColumn("_end", F.lit(0)).unionByName(ends)
    rows = rows.withColumn("_range", F.col("_range").cast("int")).repartition(tasks, "_range")
    window = Window.partitionBy("_range").orderBy("_end", F.desc_nulls_last(key), tie)
    return (rows.select("*", *(F.lead(c).over(window).alias(f"next_{c}") for c in columns))
            .filter("_end = 0").drop("_o", "_range", "_end"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of each document, of an edited copy and of the next document, with their likeness.

    In the edited copy the last half of the text is replaced by the start of
    the next document (by descending doc_id), as far as that one reaches.
    ``docs`` needs doc_id and text; other columns are ignored.  A null text is
    empty; rows with the same doc_id follow one another ordered by text; an
    empty table gives no rows, and a single document is its own successor.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = with_next_row(rows.withColumn("packed", fingerprint(F.col("text"))), "doc_id", "text", ["text", "packed"])
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = rows.select("doc_id", n_chars.cast("bigint").alias("n_chars"), "packed", "next_packed", F.concat(
        F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half)).alias("edited"))
    edited = edited.withColumn("edited_packed", fingerprint(F.col("edited")))
    return edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                         as_text(F.col("packed")).alias("fingerprint"),
                         as_text(F.col("edited_packed")).alias("edited_fingerprint"),
                         likeness(F.col("packed"), F.col("edited_packed")).alias("near_edited"),
                         likeness(F.col("packed"), F.col("next_packed")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy."""
    return edited_fingerprints(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
