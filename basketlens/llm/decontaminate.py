"""Benchmark decontamination: which words of a document belong to passages of benchmark items.

An item is searched by its windows: every run of ``window`` consecutive item
words, or the whole item if it is shorter.  A window can only occur where all
of its shingles (runs of up to three words) occur, so one shingle is enough to
find it.  The job takes the shingle that is rarest in the whole corpus as the
window's necessary prefix, looks only that one up among a document's shingles,
drops matches whose window would not fit between the document's first and last
word, and compares the remaining places word by word.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.blocks import Words, frugal, owners, prepare_workers, span_hashes, text_blocks, windows, words

# Digits, letters and all bytes of non-ASCII characters.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

SHINGLE = 3


class Keys:
    """A fixed set of 64-bit keys; a bitmap of their low bits turns most others away."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self._low(self.keys)] = True

    @staticmethod
    def _low(keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64((1 << 20) - 1)).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``keys`` that hold a member, and the member's number."""
        at = np.flatnonzero(self.seen[self._low(keys)])
        if not len(self.keys) or not len(at):
            return at[:0], at[:0]
        number = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        good = self.keys[number] == keys[at]
        return at[good], number[good]


def shingles(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start words and hashes of all runs of ``length`` words within one text."""
    at = windows(found.bounds, length)
    return at, span_hashes(found.hashes, at, at + length)


@dataclass
class ItemWindows:
    """Distinct windows of one length with their words, owners and, once chosen, prefix shingles."""

    length: int
    words: np.ndarray          # one row of word hashes per window
    items: list[np.ndarray]    # numbers of the items that hold the window
    offset: np.ndarray | None = None
    prefix: np.ndarray | None = None

    @property
    def shingle(self) -> int:
        return min(SHINGLE, self.length)

    def shingles(self) -> np.ndarray:
        """Hash of each window's shingles by offset."""
        n, places = len(self.words), self.length - self.shingle + 1
        first = (np.arange(n)[:, None] * self.length + np.arange(places)).ravel()
        return span_hashes(self.words.ravel(), first, first + self.shingle).reshape(n, places)

    def choose(self, keys: Keys, counts: np.ndarray) -> None:
        """Take the rarest shingle of each window as its prefix and order the windows by it."""
        hashes = self.shingles()
        rarity = counts[np.searchsorted(keys.keys, hashes)]
        self.offset = rarity.argmin(axis=1)
        self.prefix = hashes[np.arange(len(hashes)), self.offset]
        order = np.argsort(self.prefix, kind="stable")
        self.offset, self.prefix, self.words = self.offset[order], self.prefix[order], self.words[order]
        self.items = [self.items[i] for i in order]


def item_windows(texts: list[str | None], window: int) -> list[ItemWindows]:
    """Distinct windows of all items, by length."""
    by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    first = 0
    for block in text_blocks([pa.record_batch({"text": pa.array(texts, pa.string())})]):
        found = words(block, WORD_BYTES)
        size = np.minimum(found.counts(), window)
        for length in np.unique(size[size > 0]).tolist():
            at = windows(found.bounds, length)
            item = owners(found.bounds)[at]
            keep = size[item] == length
            by_length.setdefault(length, []).append(
                (found.hashes[at[keep, None] + np.arange(length)], item[keep] + first))
        first += len(block)
    out = []
    for length, parts in by_length.items():
        rows, number = np.unique(np.concatenate([p[0] for p in parts]), axis=0, return_inverse=True)
        item = pd.Series(np.concatenate([p[1] for p in parts])).groupby(number.ravel()).unique()
        out.append(ItemWindows(length, rows, item.tolist()))
    return out


def find_windows(found: Words, index: list[ItemWindows]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Which words lie in an occurrence of a window, and the (text, item) pairs that occur."""
    depth = np.zeros(len(found.hashes) + 1, np.int64)
    owner = owners(found.bounds)
    pairs: set[tuple[int, int]] = set()
    hashed = {s: shingles(found, s) for s in {w.shingle for w in index}}
    for w in index:
        at, hashes = hashed[w.shingle]
        keys = Keys(w.prefix)
        place, _ = keys.find(hashes)
        low = np.searchsorted(w.prefix, hashes[place], "left")
        many = np.searchsorted(w.prefix, hashes[place], "right") - low
        number = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
        token = np.repeat(at[place], many)
        start = token - w.offset[number]
        text = owner[token]
        fits = (start >= found.bounds[text]) & (start + w.length <= found.bounds[text + 1])
        start, number, text = start[fits], number[fits], text[fits]
        same = np.ones(len(start), bool)
        for k in range(w.length):
            same &= found.hashes[start + k] == w.words[number, k]
        start, number, text = start[same], number[same], text[same]
        np.add.at(depth, start, 1)
        np.add.at(depth, start + w.length, -1)
        seen = np.unique(np.stack([text, number], axis=1), axis=0)
        pairs.update((t, int(i)) for t, n in seen.tolist() for i in w.items[n])
    return np.cumsum(depth[:-1]) > 0, sorted(pairs)


def _shingle_counts(docs: DataFrame, keys: Keys, lengths: set[int]) -> np.ndarray:
    """How often each shingle of the index occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.keys), np.int64)
        for block in text_blocks(batches):
            found = words(block, WORD_BYTES)
            for length in lengths:
                total += np.bincount(shared.value.find(shingles(found, length)[1])[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch({"number": seen, "n": total[seen]})

    rows = docs.select("text").mapInArrow(frugal(count), "number bigint, n bigint").groupBy("number").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(keys.keys), np.int64)
    for number, n in rows.collect():  # at most one row per shingle of the index
        counts[number] = n
    return counts


def build_index(docs: DataFrame, texts: list[str | None], window: int) -> list[ItemWindows]:
    """Windows of the items with their necessary prefixes, chosen by the counts over ``docs``."""
    index = item_windows(texts, window)
    if index:
        keys = Keys(np.concatenate([w.shingles().ravel() for w in index]))
        counts = _shingle_counts(docs, keys, {w.shingle for w in index})
        for w in index:
            w.choose(keys, counts)
    return index


def _search(docs: DataFrame, items: list[tuple], window: int) -> DataFrame:
    """doc_id, n_words, hits (one bit per word) and items of every document, for one part of the benchmark."""
    spark = docs.sparkSession
    names = [None if i is None else str(i) for i, _ in items]
    shared = spark.sparkContext.broadcast((build_index(docs, [t for _, t in items], window), names))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, names = shared.value
        for block in text_blocks(batches):
            found = words(block, WORD_BYTES)
            hit, pairs = find_windows(found, index)
            listed: list[set] = [set() for _ in range(len(block))]
            for text, item in pairs:
                if names[item] is not None:
                    listed[text].add(names[item])
            touched = np.add.reduceat(np.append(hit, False), found.bounds[:-1], dtype=np.int64) * (found.counts() > 0)
            yield pa.record_batch({
                "doc_id": block.rows.column("doc_id"), "version": block.rows.column("version"),
                "n_words": found.counts(), "n_hit": touched,
                "hits": pa.array([np.packbits(hit[a:b]).tobytes() if n else b"" for a, b, n in zip(
                    found.bounds[:-1].tolist(), found.bounds[1:].tolist(), touched.tolist())], pa.binary()),
                "items": pa.array([sorted(x) for x in listed], pa.list_(pa.string()))})

    return docs.mapInArrow(frugal(search), "doc_id bigint, version bigint, n_words bigint, n_hit bigint, hits binary, "
                                   "items array<string>")


def _merge(parts: pd.DataFrame) -> pd.DataFrame:
    """One document's results over all parts of the benchmark, a word being hit if any part hits it."""
    hits = [np.frombuffer(h, np.uint8) for h in parts["hits"] if len(h)]
    n_hit = int(np.bitwise_count(np.bitwise_or.reduce(hits)).sum()) if hits else 0
    return pd.DataFrame({"doc_id": parts["doc_id"][:1], "version": parts["version"][:1], "n_hit": n_hit,
                         "items": [sorted({i for x in parts["items"] for i in x})]})


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, min_share: float = 0.05,
                      max_index_words: int = 4_000_000) -> DataFrame:
    """doc_id, version (xxhash64 of the text), n_words, n_hit, items and contaminated of every document.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  A document is contaminated if at least ``min_share``
    of its words are hit.  Words are runs of digits, letters and non-ASCII
    characters, compared without regard to ASCII case.  A null text has no
    words; an item without id counts for hits but is not listed; repeated rows
    give one result each.  An empty benchmark leaves every document clean.

    The items' windows are sent to all workers.  A benchmark of more than
    ``max_index_words`` words is searched in parts of about that size, one
    pass over the documents each, and the parts' hits are united by document.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("version"), F.col("text").cast("string"))
    benchmark = benchmark.select("item_id", F.col("text").cast("string")).distinct()
    size = benchmark.agg(F.sum(F.size(F.split("text", "[^0-9A-Za-z\\x{80}-\\x{10FFFF}]+")))).first()[0] or 0
    parts = -(-size // max_index_words) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    results = [_search(docs, [tuple(r) for r in benchmark.filter(part == p).collect()], window) for p in range(parts)]
    found = results[0]
    if parts > 1:
        every = results[0]
        for more in results[1:]:
            every = every.unionByName(more)
        united = (every.filter("n_hit > 0").distinct().groupBy("doc_id", "version")
                  .applyInPandas(_merge, "doc_id bigint, version bigint, n_hit bigint, items array<string>"))
        known = results[0].select("doc_id", "version", "n_words").alias("d")
        found = known.join(united.alias("u"), F.col("d.doc_id").eqNullSafe(F.col("u.doc_id"))
                           & (F.col("d.version") == F.col("u.version")), "left").select(
            "d.doc_id", "d.version", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return found.select("doc_id", "version", "n_words", "n_hit", "items", (
        (F.col("n_hit") > 0) & (F.col("n_hit") * (1 / min_share) >= F.col("n_words"))).alias("contaminated"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items found."""
    found = benchmark_overlap(spark.read.parquet(os.path.join(data_dir, "documents.parquet")),
                              spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
