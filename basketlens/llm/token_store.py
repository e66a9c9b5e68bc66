"""Token files: one concatenated id array per segment with Elias-Fano document boundaries.

A store is a folder of Parquet files.  Each row is a segment: the ids of some
thousand documents back to back (16 or 32 bits each) and the documents' end
positions in Elias-Fano form.  Of each position the low bits are stored
plainly and the high bits in unary, about two bits plus the low ones per
document, where a table of 64-bit offsets takes 64.  A directory with the
number of ones before every 512 bits answers ``select`` without decoding the
rest.  Segments are written in ascending doc_id order.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.config import run_path, ship_code
from basketlens.llm.blocks import text_blocks
from basketlens.llm.tokens import share_tokenizer, token_table

SUPERBLOCK = 64  # bytes of the unary part per directory entry

SEGMENTS = ("part int, before bigint, n_tokens bigint, id_bytes int, ids binary, doc_ids array<bigint>, "
            "low_bits int, low binary, high binary, ones binary")


@dataclass
class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space."""

    size: int
    low_bits: int
    low: bytes
    high: bytes
    ones: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        universe = int(values[-1]) + 1 if n else 1
        low_bits = max(0, (universe // max(n, 1)).bit_length() - 1)
        low = np.packbits(((values[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8).ravel(), bitorder="little")
        size = n + (universe >> low_bits) + 1
        bits = np.zeros(-(-size // (8 * SUPERBLOCK)) * 8 * SUPERBLOCK, np.uint8)
        bits[(values >> low_bits) + np.arange(n)] = 1
        ones = np.cumsum(bits.reshape(-1, 8 * SUPERBLOCK).sum(axis=1, dtype=np.int64))
        return cls(n, low_bits, low.tobytes(), np.packbits(bits, bitorder="little").tobytes(),
                   np.concatenate([[0], ones[:-1]]).astype("<u4").tobytes())

    def select(self, index: np.ndarray, chunk: int = 4096) -> np.ndarray:
        """The values at the given places, each found through the directory and one superblock."""
        index = np.asarray(index, np.int64)
        before = np.frombuffer(self.ones, "<u4").astype(np.int64)
        high = np.frombuffer(self.high, np.uint8).reshape(-1, SUPERBLOCK)
        low = np.frombuffer(self.low, np.uint8)
        out = np.empty(len(index), np.int64)
        for a in range(0, len(index), chunk):
            i = index[a:a + chunk]
            block = np.searchsorted(before, i, "right") - 1
            bits = np.unpackbits(high[block], axis=1, bitorder="little")
            rank = np.cumsum(bits, axis=1, dtype=np.int16)
            at = np.argmax(rank > (i - before[block])[:, None], axis=1) + block * 8 * SUPERBLOCK
            value = (at - i) << self.low_bits
            for b in range(self.low_bits):
                bit = i * self.low_bits + b
                value |= ((low[bit >> 3] >> (bit & 7)) & 1).astype(np.int64) << b
            out[a:a + chunk] = value
        return out


def write_token_store(docs: DataFrame, path: str, tokenizer: str = "word_bpe_49k.json",
                      tokenizer_dir: str | None = None, end_id: int = 2) -> None:
    """Encode all documents, each followed by ``end_id``, and write them in ascending doc_id order.

    ``docs`` needs doc_id and text; other columns are ignored.  A null text is
    empty, a null doc_id comes first, and rows with the same doc_id follow one
    another ordered by text.  An empty table gives a store without segments.
    """
    spark = docs.sparkSession
    ship_code(spark)
    shared = share_tokenizer(spark, tokenizer_dir, tokenizer)

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part = token_table(shared), TaskContext.get().partitionId()
        width = 2 if max(table.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        before = 0
        for block in text_blocks(batches):
            ids, bounds, _ = table.encode(block)
            ids = np.insert(ids, bounds[1:], end_id).astype(f"<u{width}")
            ends = EliasFano.encode(bounds[1:] + np.arange(1, len(block) + 1))
            yield pa.RecordBatch.from_pylist([{
                "part": part, "before": before, "n_tokens": len(ids), "id_bytes": width, "ids": ids.tobytes(),
                "doc_ids": block.rows.column("doc_id").to_pylist(), "low_bits": ends.low_bits, "low": ends.low,
                "high": ends.high, "ones": ends.ones}], schema=schema)
            before += len(ids)

    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
                        ("id_bytes", pa.int32()), ("ids", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                        ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("ones", pa.binary())])
    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(segments, SEGMENTS).write.option("compression", "zstd").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (binary, unsigned 32-bit) from a store's files."""
    ship_code(spark)
    stored = spark.read.schema(SEGMENTS).parquet(path)
    # One row per written partition: the place in the whole store where its first id lies.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["ones"])
                ends = ends.select(np.arange(ends.size))
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                yield pa.record_batch({
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "within": row["before"] + np.concatenate([[0], ends[:-1]]),
                    "ids": pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(
                        np.concatenate([[0], ends * 4]).astype(np.int32)), pa.py_buffer(ids)])})

    found = stored.drop("n_tokens").mapInArrow(documents, "part int, doc_id bigint, within bigint, ids binary")
    return (found.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("part_start") + F.col("within")).alias("start"), "ids"))


def stored_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token store below the shared work folder and report each document read back."""
    path = run_path(spark, "token-store")
    write_token_store(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), path)
    return read_token_store(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
