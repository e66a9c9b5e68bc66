"""Removal of repeated passages: every byte of a string of 100 bytes that also starts earlier in the corpus.

The corpus is too large for one suffix array, so equal strings are brought
together first.  Each string of 100 bytes is known by the smallest hash of the
32-byte runs in it, its anchor; equal strings have equal anchors, and
neighbouring strings mostly share theirs.  A stretch is a row of neighbouring
strings with one anchor.

1. Stretches are shuffled by anchor, as hashes and positions.  If a whole
   stretch occurs more than once, all but its first occurrence are repeats.
2. First occurrences of different stretches with one anchor can still overlap
   in part, and a stretch whose anchor returns can repeat itself.  Only their
   bytes are shuffled; each task builds suffix arrays over them, and
   neighbouring suffixes with 100 bytes in common are repeats of the earliest.
   An anchor in a phrase that many texts share would bring more bytes together
   than a suffix array should hold.  Its strings are split further, by the
   smaller hash of their two 99-byte runs: what then meets is at most two
   strings long and differs in two bytes only, so equal bytes aside, it is a few
   megabytes in the largest corpus.
3. The repeated strings' byte ranges are united by document and cut out.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlens.config import write_scratch
from basketlens.llm.blocks import (TextBlock, byte_codes, frugal, mix64, owners, prepare_workers, span_hashes,
                                    text_blocks)
from basketlens.llm.numbering import brought_back, number_documents, set_aside
from basketlens.llm.suffixes import same_prefix, suffix_array

LENGTH, ANCHOR = 100, 32
LONG_ANCHOR = LENGTH - 1   # splits the strings of common anchors
SORTED_BYTES = 2 << 20     # bytes of stretches per suffix array; one anchor's stretches stay together
COMMON_BYTES = 4 << 20     # an anchor with more bytes of contested stretches is common


def _sliding(values: np.ndarray, size: int, choose: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        values = choose(values[:-width], values[width:])
        width *= 2
    return choose(values[:len(values) - (size - width)], values[size - width:])


def whole_strings(offsets: np.ndarray) -> np.ndarray:
    """For every byte whether a string that begins there ends within its text."""
    size = np.diff(offsets)
    inside = np.zeros(offsets[-1] + 1, np.int8)
    inside[offsets[:-1][size >= LENGTH]] = 1
    inside[offsets[1:][size >= LENGTH] - LENGTH + 1] -= 1
    return np.cumsum(inside[:-1], dtype=np.int8) > 0


def anchored_stretches(data: np.ndarray, wanted: np.ndarray,
                       anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first string, number of strings and ``loops`` of each stretch, over all ``wanted`` strings.

    Only in a stretch with ``loops``, where the anchor returns, can a string repeat within the stretch.
    """
    if not wanted.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    at = np.arange(len(data) - anchor + 1)
    runs, hashes = LENGTH - anchor + 1, span_hashes(byte_codes(data), at, at + anchor)
    low = _sliding(hashes, runs, np.minimum)
    edge = np.zeros(runs - 1, np.uint64)
    anchors = np.flatnonzero(_sliding(np.concatenate([edge, low, edge]), runs, np.maximum) == hashes)
    again = (hashes[anchors[1:]] == hashes[anchors[:-1]]) & (np.diff(anchors) <= runs)
    returning = np.unique(hashes[anchors[1:][again]])
    inside = wanted[:len(low)]
    begins = inside.copy()
    begins[1:] &= (low[1:] != low[:-1]) | ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= begins[1:] | ~inside[1:]
    start = np.flatnonzero(begins)
    return low[start], start, np.flatnonzero(ends) + 1 - start, np.isin(low[start], returning)


def _own_key(row: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix64(row.astype(np.uint64) * np.uint64(1 << 20) + start.astype(np.uint64))


def _stretch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each stretch once per block and content; further ones are repeats already and say so."""
    for block in text_blocks(batches):
        anchor, start, count, loops = anchored_stretches(block.data, whole_strings(block.offsets))
        content = span_hashes(byte_codes(block.data), start, start + count + LENGTH - 1)
        text = np.searchsorted(block.offsets, start, "right") - 1
        row = block.rows.column("_row").to_numpy(zero_copy_only=False)[text]
        start = start - block.offsets[text]
        order = np.lexsort((start, row, content))
        repeat = np.zeros(len(order), bool)
        repeat[order[1:]] = (content[order[1:]] == content[order[:-1]]) & (anchor[order[1:]] == anchor[order[:-1]])
        # Known repeats need no partner; a key of their own spreads them over the tasks.
        anchor = np.where(repeat, _own_key(row, start), anchor)
        yield pa.record_batch({"anchor": anchor.view(np.int64), "content": np.where(repeat, 0, content.view(np.int64)),
                               "_row": row, "start": start.astype(np.int32),
                               "count": np.where(repeat, -count, count).astype(np.int32), "loops": loops})


def _split_strings(block: TextBlock, begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Long anchor, first string and number of strings (one or two) for all strings of common anchors."""
    wanted = np.zeros(len(block.data) + 1, np.int8)
    wanted[begin] += 1
    wanted[begin + count] -= 1
    anchor, begin, count, loops = anchored_stretches(block.data, np.cumsum(wanted[:-1], dtype=np.int8) > 0, LONG_ANCHOR)
    # One byte over and over gives one long stretch of equal strings: take them singly.
    parts = np.where(loops, count, 1)
    bounds = np.concatenate([[0], np.cumsum(parts)])
    of = owners(bounds)
    return anchor[of], begin[of] + np.arange(bounds[-1]) - bounds[of], np.where(loops, 1, count)[of]


def _contested_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of contested stretches by anchor, those of common anchors by long anchor.

    Of equal parts of common anchors in a block only the first needs a partner; the others are
    repeats already, and neighbouring ones make one row without bytes.
    """
    for block in text_blocks(batches):
        lists = block.rows.column("stretches")
        text = owners(np.asarray(lists.offsets) - lists.offsets[0].as_py())
        items, rows = lists.flatten(), block.rows.column("_row").to_numpy()
        begin, count = items.field("start").to_numpy() + block.offsets[text], items.field("count").to_numpy()
        common, raw = items.field("common").to_numpy(zero_copy_only=False), block.data.tobytes()

        def parts(key: np.ndarray, begin: np.ndarray, count: np.ndarray, data: pa.Array, loops: bool) -> pa.RecordBatch:
            text = np.searchsorted(block.offsets, begin, "right") - 1
            row, start = rows[text], begin - block.offsets[text]
            return pa.record_batch({
                "key": _own_key(row, start).view(np.int64) if key is None else key, "_row": row,
                "start": start.astype(np.int32), "count": count.astype(np.int32),
                "loops": np.full(len(row), loops), "bytes": data})

        def cut(begin: np.ndarray, count: np.ndarray) -> pa.Array:
            return pa.array([raw[a:b] for a, b in zip(begin.tolist(), (begin + count + LENGTH - 1).tolist())], pa.binary())

        few = begin[~common], count[~common]
        yield parts(items.field("anchor").to_numpy()[~common], *few, cut(*few), True)
        if not common.any():
            continue
        key, begin, count = _split_strings(block, begin[common], count[common])
        content = span_hashes(byte_codes(block.data), begin, begin + count + LENGTH - 1)
        order = np.lexsort((begin, rows[np.searchsorted(block.offsets, begin, "right") - 1], content, key))
        key, begin, count = key[order], begin[order], count[order]
        data = cut(begin, count)
        repeat = _same_as_before(data)
        fresh = np.flatnonzero(~repeat)
        yield parts(key[fresh].view(np.int64), begin[fresh], count[fresh], data.take(pa.array(fresh)), False)
        order = np.flatnonzero(repeat)[np.argsort(begin[repeat])]
        begin, end = begin[order], (begin + count)[order]
        new = np.flatnonzero(np.append(True, begin[1:] != end[:-1])[:len(begin)])
        last = np.append(new[1:], len(begin))[:len(new)] - 1
        yield parts(None, begin[new], end[last] - begin[new], pa.nulls(len(new), pa.binary()), False)


def _same_as_before(data: pa.Array) -> np.ndarray:
    """Whether each item has the same bytes as the one before it."""
    same = pc.fill_null(pc.equal(data.slice(1), data.slice(0, max(len(data) - 1, 0))), False)
    return np.append(False, same.to_numpy(zero_copy_only=False))[:len(data)]


def _repeated_strings(table: pa.RecordBatch) -> pa.RecordBatch:
    """Byte ranges of strings that occur earlier among the given stretches, found in their suffix array.

    Stretches are put in ascending order of document and start within a key, so
    the smallest position in the joined text is the earliest occurrence.  One
    that is alone with its key and has no ``loops`` cannot hold a repeat.
    """
    key, row, start = (table.column(name).to_numpy() for name in ("key", "_row", "start"))
    order = np.lexsort((start, row, key))
    joint = np.append(False, key[order[1:]] == key[order[:-1]])
    joint[:-1] |= joint[1:]
    table = table.take(pa.array(order[joint | table.column("loops").to_numpy(zero_copy_only=False)[order]]))
    if not table.num_rows:
        return pa.record_batch({"_row": row[:0], "from": start[:0], "to": start[:0]})
    _, ends, data = table.column("bytes").buffers()
    cuts = np.frombuffer(ends, np.int64)[table.column("bytes").offset:][:table.num_rows + 1]
    size, n = np.diff(cuts), table.num_rows
    text = np.insert(np.frombuffer(data, np.uint8)[cuts[0]:cuts[-1]], cuts[1:] - cuts[0], 0)
    begins = cuts[:-1] - cuts[0] + np.arange(n)
    order = suffix_array(text, LENGTH)
    room = np.repeat((begins + size).astype(order.dtype), size + 1)
    room -= np.arange(len(text), dtype=order.dtype)
    order = order[(room >= LENGTH)[order]]
    del room
    fresh = ~same_prefix(text, order, LENGTH)
    earliest = np.minimum.reduceat(order, np.flatnonzero(fresh)) if len(order) else order
    repeats = np.sort(order[order != earliest[np.cumsum(fresh, dtype=order.dtype) - 1]])
    of = np.searchsorted(begins, repeats, "right") - 1
    new = np.flatnonzero(np.append(True, (np.diff(repeats) > 1) | (np.diff(of) > 0))[:len(repeats)])
    last = np.append(new[1:], len(repeats))[:len(new)] - 1
    shift = table.column("start").to_numpy()[of[new]] - begins[of[new]]
    return pa.record_batch({"_row": table.column("_row").to_numpy()[of[new]], "from": (repeats[new] + shift).astype(np.int32),
                            "to": (repeats[last] + shift + LENGTH).astype(np.int32)})


def _joined(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    """All rows in one batch; with large_binary there is no limit that would need a second one."""
    (batch,) = pa.Table.from_batches(held).combine_chunks().to_batches()
    return batch


def _sorted_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among incoming rows, which are sorted by key, bytes and position.

    Rows without bytes are known repeats, and so is a row with the key and bytes of the one before.
    The others are joined up to SORTED_BYTES, whole keys at a time, and each join is searched.
    """
    held: list[pa.RecordBatch] = []
    before = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, data = batch.column("key").to_numpy(), batch.column("bytes")
        repeat = _same_as_before(data)
        repeat[1:] &= key[1:] == key[:-1]
        repeat[0] = (key[0], data[0].as_py()) == before
        before = key[-1], data[-1].as_py()
        repeat |= data.is_null().to_numpy(zero_copy_only=False)
        start = batch.column("start").to_numpy()[repeat]
        yield pa.record_batch({"_row": batch.column("_row").to_numpy()[repeat], "from": start,
                               "to": start + batch.column("count").to_numpy()[repeat] + np.int32(LENGTH - 1)})
        batch = batch.filter(pa.array(~repeat))
        if not batch.num_rows:
            continue
        held.append(pa.record_batch({**{name: batch.column(name) for name in ("key", "_row", "start", "loops")},
                                     "bytes": batch.column("bytes").cast(pa.large_binary())}))
        if sum(b.column("bytes").nbytes for b in held) < SORTED_BYTES:
            continue
        joined = _joined(held)
        keys = joined.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))   # the last key may go on in the next batch
        size = np.frombuffer(joined.column("bytes").buffers()[1], np.int64)[joined.column("bytes").offset:][:len(keys) + 1]
        begin = 0
        while begin < cut:
            end = min(cut, max(begin + 1, int(np.searchsorted(size, size[begin] + SORTED_BYTES))))
            end = int(np.searchsorted(keys, keys[end - 1], "right")) if end < cut else cut
            yield _repeated_strings(joined.slice(begin, end - begin))
            begin = end
        held = [joined.slice(cut)]
    if held:
        yield _repeated_strings(_joined(held))


def repeated_ranges(docs: DataFrame, common_bytes: int = COMMON_BYTES) -> DataFrame:
    """row, from and to: byte ranges covered by strings that start earlier.  ``docs`` has row (unique) and text."""
    rows = docs.select("_row", "text").mapInArrow(
        frugal(_stretch_rows), "anchor bigint, content bigint, _row bigint, start int, count int, loops boolean")
    by_anchor = Window.partitionBy("anchor")
    rank = F.rank().over(by_anchor.orderBy("content", "_row", "start"))
    same = F.rank().over(by_anchor.orderBy("content"))
    repeat = (F.col("count") < 0) | (F.col("rank") > F.col("same"))
    contested_bytes = F.sum(F.when(~repeat, F.col("count") + LENGTH - 1)).over(by_anchor)
    marked = (rows.withColumns({"rank": rank, "same": same})
              .withColumns({"contents": F.max("same").over(by_anchor), "repeat": repeat,
                            "common": F.coalesce(contested_bytes > common_bytes, F.lit(False))})
              .filter("repeat or loops or contents > 1")
              .select("anchor", "_row", "start", F.abs("count").alias("count"), "repeat", "common"))
    marked = write_scratch(marked, docs.sparkSession, "stretches")
    whole = marked.filter("repeat").select("_row", F.col("start").alias("from"), (
        F.col("start") + F.col("count") + LENGTH - 1).alias("to"))
    contested = marked.filter("not repeat").groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("start", "count", "anchor", "common"))).alias("stretches"))
    parts = (docs.select("_row", "text").join(contested, "_row")
             .mapInArrow(frugal(_contested_parts), "key bigint, _row bigint, start int, count int, loops boolean, "
                                                  "bytes binary")
             .repartition("key").sortWithinPartitions("key", "bytes", "_row", "start")
             .mapInArrow(frugal(_sorted_groups), "_row bigint, from int, to int"))
    return whole.unionByName(parts)


def remove_repeats(docs: DataFrame, common_bytes: int = COMMON_BYTES) -> DataFrame:
    """``docs`` with kept (binary), n_bytes, n_removed and n_spans.

    ``docs`` needs doc_id and text and keeps its columns, but for those named like the new ones.  Texts are compared
    as UTF-8 bytes; a null text is empty.  Of equal strings the one in the
    smallest doc_id stays, or the first within a document; rows with the same
    doc_id are ordered by text.  ``kept`` can end or begin within a character.
    ``common_bytes`` bounds a task's memory, never what is found.
    """
    prepare_workers(docs.sparkSession)
    columns = docs.columns
    docs = number_documents(set_aside(docs))
    ranges = repeated_ranges(docs, common_bytes).groupBy("_row").agg(F.collect_list(F.struct("from", "to")).alias("ranges"))
    added = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(added).fields])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            lists = block.rows.column("ranges")
            text, items = owners(np.asarray(lists.offsets) - lists.offsets[0].as_py()), lists.flatten()
            depth = np.zeros(len(block.data) + 1, np.int32)
            np.add.at(depth, items.field("from").to_numpy() + block.offsets[text], 1)
            np.add.at(depth, items.field("to").to_numpy() + block.offsets[text], -1)
            gone = np.cumsum(depth[:-1]) > 0
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            heads = block.offsets[:-1][np.diff(block.offsets) > 0]
            first[heads] = gone[heads]
            size = np.diff(block.offsets)
            removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[block.offsets]) for x in (gone, first))
            ends = np.concatenate([[0], np.cumsum(size - removed)]).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(ends), pa.py_buffer(block.data[~gone])])
            rows = block.rows.drop_columns(["ranges"])
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(size), pa.array(removed), pa.array(spans), kept],
                names=[*rows.schema.names, "n_bytes", "n_removed", "n_spans", "kept"])

    found = docs.join(ranges, "_row", "left").select(*docs.columns, "ranges").mapInArrow(frugal(cut), schema)
    return brought_back(found, columns, ["n_bytes", "n_removed", "n_spans", "kept"])


def as_text(kept: Column) -> Column:
    """Kept bytes as text, without the remains of characters that a cut went through."""
    @F.pandas_udf("string")
    def decode(parts: pd.Series) -> pd.Series:
        return parts.map(lambda part: bytes(part).decode("utf-8", "ignore"))

    return decode(kept)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are cut out."""
    found = remove_repeats(spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
