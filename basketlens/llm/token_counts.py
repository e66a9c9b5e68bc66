"""Token counts of a document's sections from one encoding of the whole document.

Encoding each section alone gives other tokens at its edges than the model
will see.  Here a document is encoded once, and the character span of every
token is joined to the spans of the sections.  The sections are the text's
lines, each with its line break, so together they cover the text.  A token
that crosses a boundary counts for the section that holds its first
character; ``n_crossing`` says how many of a section's tokens reach beyond it.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.config import ship_code
from basketlens.llm.blocks import text_blocks
from basketlens.llm.tokens import share_tokenizer, token_table

SCHEMA = ("doc_id bigint, section int, start bigint, end bigint, n_tokens bigint, n_crossing bigint, "
          "doc_tokens bigint")


def line_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where a line begins: at each text's start and after each line break within it."""
    after = np.flatnonzero(data == 10) + 1
    return np.union1d(after[after < len(data)], offsets[:-1][np.diff(offsets) > 0])


def section_token_counts(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json",
                         tokenizer_dir: str | None = None) -> DataFrame:
    """One row per line of each document: its character span and the tokens allocated to it.

    ``docs`` needs doc_id and text; other columns are ignored.  A null or
    empty text has one empty section without tokens, repeated rows are counted
    each, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_code(spark)
    shared = share_tokenizer(spark, tokenizer_dir, tokenizer)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(shared, spans=True)
        for block in text_blocks(batches):
            _, bounds, spans = table.encode(block)
            chars = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
            lines = line_starts(block.data, block.offsets)
            first = np.searchsorted(lines, block.offsets[:-1])
            empty = np.flatnonzero(np.diff(block.offsets) == 0)
            doc = np.searchsorted(block.offsets, lines, "right") - 1
            line_char = chars[lines]
            line_end = np.append(line_char[1:], chars[-1])
            owner = np.searchsorted(line_char, spans[:, 0], "right") - 1
            tokens = np.bincount(owner, minlength=len(lines))
            crossing = np.bincount(owner[spans[:, 1] > line_end[owner]], minlength=len(lines))
            base = chars[block.offsets[:-1]]
            none = np.zeros(len(empty), np.int64)
            rows = np.concatenate([doc, empty])
            yield pa.record_batch({
                "doc_id": block.rows.column("doc_id").take(pa.array(rows)),
                "section": np.concatenate([np.arange(len(lines)) - first[doc], none]).astype(np.int32),
                "start": np.concatenate([line_char - base[doc], none]),
                "end": np.concatenate([line_end - base[doc], none]),
                "n_tokens": np.concatenate([tokens, none]), "n_crossing": np.concatenate([crossing, none]),
                "doc_tokens": np.diff(bounds)[rows]})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(count, SCHEMA)


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every line of every document."""
    return section_token_counts(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
