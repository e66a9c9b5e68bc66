"""Packing by power-of-two decomposition: training sequences that never cross documents.

A document of n tokens is cut into full sequences of the longest length and
then into one piece for each binary digit of the rest, longest first.  Every
piece is a sequence of its own, its length is a power of two, and sequences
of equal length form a bucket from which batches are drawn.  Nothing is
padded and no token attends to another document.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.blocks import frugal, prepare_workers, text_blocks
from basketlens.llm.tokens import share_tokenizer, token_table

SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"


def binary_pieces(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document index, start and length of every piece, in document order."""
    sizes = longest >> np.arange(longest.bit_length())
    counts = np.empty((len(lengths), len(sizes)), np.int64)
    counts[:, 0] = lengths // longest
    counts[:, 1:] = (lengths[:, None] & sizes[None, 1:]) > 0
    doc = np.repeat(np.arange(len(lengths)), counts.sum(axis=1))
    length = np.repeat(np.tile(sizes, len(lengths)), counts.ravel())
    done = np.cumsum(length) - length
    before = np.cumsum(lengths) - lengths
    return doc, done - before[doc], length


def pack_documents(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", tokenizer_dir: str | None = None,
                   end_id: int = 0, longest: int = 1024) -> DataFrame:
    """Sequences of power-of-two length with their token ids.

    ``docs`` needs doc_id and text; other columns are ignored.  A null or
    empty text gives the end id alone, repeated rows are packed once each, and
    an empty table gives no rows.  ``ids`` holds little-endian unsigned 32-bit
    ids, ``start`` the document's ids before the piece, ``length`` the bucket.
    ``sequence_id`` is unique within the result.  The job is one pass without
    a shuffle.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = share_tokenizer(spark, tokenizer_dir, tokenizer)

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(shared)
        for block in text_blocks(batches):
            ids, bounds, _ = table.encode(block)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            lengths = np.diff(bounds) + 1
            doc, start, length = binary_pieces(lengths, longest)
            ends = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": block.rows.column("doc_id").take(pa.array(doc)), "start": start, "length": length,
                "ids": pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids)]),
                "doc_tokens": lengths[doc]})

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(frugal(pieces), SCHEMA)
            .withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("bigint")))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to one folder per length, the buckets that batches are read from."""
    sequences.hint("rebalance", "length").write.partitionBy("length").parquet(path)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with the checksum of its ids and its place in a sequence."""
    packed = pack_documents(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
