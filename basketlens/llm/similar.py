"""Near-duplicate documents: an n-gram Jaccard join filtered under several token orders.

If the shingle sets of two documents are similar enough, they share a shingle
among the first few of each set, whatever total order the shingles are sorted
by.  Candidates come from a join on those first few shingles in one order and
must also share one in two further orders before their whole sets are
compared.  All orders put shingles that are frequent in the corpus last.

Groups of copies are never expanded into pairs.  Among the documents with a
shingle in common one is the hub, and only the hub is compared with the
others.  Documents that a hub has joined need no further comparison with each
other; what is left, pairs of documents still in different components, is
compared in a second join.  There a shingle's place in the order bounds how
large a similar set can be, and only documents whose sizes fit meet.  So pages
that share a template, but too little of their text, form no pairs.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.config import write_scratch
from basketlens.llm.blocks import (TextBlock, frugal, mix64, owners, prepare_workers, span_hashes, text_blocks, windows,
                                   words)
from basketlens.llm.numbering import brought_back, number_documents, set_aside
from basketlens.operators.density import connected_components

# Words are runs without white space.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[*range(9, 14), 32]] = False

ORDERS = (1, 2, 3)
CELLS = 1 << 20
PARITY_BITS, WIDE_BITS = 512, 8192   # the wide ones for sets of more than WIDE_FROM shingles
WIDE_FROM = 1200

# What is known of a text: size of its set, the first text of its block with the same set, a digest and parities.
FACTS = pa.schema([("n", pa.int64()), ("twin", pa.int64()), ("digest", pa.int64()), ("parity", pa.list_(pa.int64())),
                   ("wide", pa.list_(pa.int64()))])


def shingle_sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and the texts' bounds in them."""
    found = words(block, WORD_BYTES)
    at = windows(found.bounds, size)
    short = np.flatnonzero((found.counts() > 0) & (found.counts() < size))
    hashes = np.concatenate([span_hashes(found.hashes, at, at + size),
                             span_hashes(found.hashes, found.bounds[short], found.bounds[short + 1])])
    text = np.concatenate([owners(found.bounds)[at], short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[:len(hashes)]
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(block) + 1))


def cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def prefixes(hashes: np.ndarray, bounds: np.ndarray, frequent: np.ndarray, order: int, percent: int) -> np.ndarray:
    """Places of the shingles that a similar set must share one of, under one token order."""
    text = owners(bounds)
    rank = (mix64(hashes + np.uint64(order)) >> np.uint64(8)) | (frequent[cells(hashes)].astype(np.uint64) << np.uint64(56))
    at = np.lexsort((rank, text))
    n = np.diff(bounds)
    keep = n + (-percent * n // 100) + 1    # n less the least overlap (rounded up), and one more
    return at[np.arange(len(at)) - bounds[text] < keep[text]]


def frequent_cells(docs: DataFrame, size: int) -> np.ndarray:
    """Binary order of magnitude of how often shingles occur, for cells of shingles with far more than their share.

    Each task reports its heaviest cells only, so the result is small.  It
    decides how many candidates there are, never which pairs are found.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for block in text_blocks(batches):
            np.add.at(total, cells(shingle_sets(block, size)[0]), 1)
        heavy = np.flatnonzero(total > 8 + 4 * total.mean())
        yield pa.record_batch({"cell": heavy, "n": total[heavy]})

    found = docs.select("text").mapInArrow(frugal(count), "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(CELLS, np.uint8)
    for cell, n in found.collect():     # at most CELLS rows
        out[cell] = int(n).bit_length()
    return out


def parities(hashes: np.ndarray, bounds: np.ndarray, bits: int) -> np.ndarray:
    """For each text ``bits`` bits that tell whether an odd number of its shingles falls on them.

    Two texts differ in at most as many bits as there are shingles in one set only.
    """
    at = owners(bounds) * bits + (hashes & np.uint64(bits - 1)).astype(np.int64)
    odd = np.bincount(at, minlength=(len(bounds) - 1) * bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(bounds) - 1, -1)


def select_rows(texts: DataFrame, wanted: DataFrame, broadcast_rows: int = 500_000) -> DataFrame:
    """The texts of the wanted rows; a list of up to ``broadcast_rows`` numbers is sent to the texts."""
    wanted = write_scratch(wanted.distinct(), texts.sparkSession, "wanted")
    if wanted.count() <= broadcast_rows:
        wanted = F.broadcast(wanted)
    return texts.join(wanted, "_row", "left_semi")


def _links(pairs: DataFrame, facts: DataFrame, texts: DataFrame, frequent, size: int, percent: int) -> DataFrame:
    """The candidate pairs (a, b) that are similar.

    Length and parities rule most others out, equal digests need no comparison.
    The rest must share a prefix shingle under the further orders before the
    whole sets are compared.
    """
    spark = pairs.sparkSession
    one = facts.select(F.col("_row").alias("a"), F.col("n").alias("na"), F.col("digest").alias("da"),
                       F.col("parity").alias("pa"), F.col("wide").alias("wa"))
    apart = F.when(F.col("wa").isNotNull() & F.col("wb").isNotNull(), _apart("wa", "wb", WIDE_BITS // 64)).otherwise(
        _apart("pa", "pb", PARITY_BITS // 64))
    pairs = write_scratch(pairs.join(one, "a").join(one.toDF("b", "nb", "db", "pb", "wb"), "b")
                          .filter(_can_be_similar(apart, percent))
                          .select("a", "b", ((F.col("da") == F.col("db")) & (F.col("na") == F.col("nb"))).alias("equal")),
                          spark, "candidates")
    equal, pairs = pairs.filter("equal").select("a", "b"), pairs.filter("not equal").select("a", "b")

    def signature(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            hashes, bounds = shingle_sets(block, size)
            orders = []
            for order in ORDERS[1:]:
                at = np.sort(prefixes(hashes, bounds, frequent.value, order, percent))
                orders.append(np.split(hashes[at].view(np.int64), np.searchsorted(at, bounds[1:-1])))
            yield pa.record_batch({"_row": block.rows.column("_row"),
                                   "prefixes": pa.array([list(x) for x in zip(*orders)], pa.list_(pa.list_(pa.int64()))),
                                   "shingles": pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])],
                                                        pa.binary())})

    ends = pairs.select(F.col("a").alias("_row")).union(pairs.select("b"))
    sets = write_scratch(select_rows(texts, ends).mapInArrow(
        frugal(signature), "_row bigint, prefixes array<array<bigint>>, shingles binary"), spark, "shingle-sets")
    prefix = sets.select(F.col("_row").alias("a"), F.col("prefixes").alias("pa"))
    shared = [F.arrays_overlap(F.col("pa")[k], F.col("pb")[k]) for k in range(len(ORDERS) - 1)]
    pairs = pairs.join(prefix, "a").join(prefix.toDF("b", "pb"), "b")
    for condition in shared:
        pairs = pairs.filter(condition)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("sa"), batch.column("sb")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.count_nonzero(x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y)
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    whole = sets.select(F.col("_row").alias("a"), F.col("shingles").alias("sa"))
    compared = (pairs.select("a", "b").join(whole, "a").join(whole.toDF("b", "sb"), "b")
                .select("a", "b", "sa", "sb").mapInArrow(frugal(compare), "a bigint, b bigint"))
    return compared.unionByName(equal)


def _apart(a: str, b: str, longs: int) -> Column:
    """Number of bits in which two parity columns differ."""
    return sum(F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(longs))


def _can_be_similar(apart: Column, percent: int) -> Column:
    """Whether length and differing parities allow the similarity: few enough shingles lie in one set only."""
    return ((100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
            & ((100 + percent) * apart <= (100 - percent) * (F.col("na") + F.col("nb"))))


def meetings(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of a document (a) outside the main component around a shingle and one (b) around it that can be similar.

    Similar sets of na and nb shingles share at least percent * (na + nb) /
    (100 + percent) of them.  So the first shingle they share has at least as
    many from its place on in either set, which bounds the size of the other.
    Only if the bound is not below a set's own size can the other be the larger
    one.  Both the role and a range of sizes are part of the join key.
    """
    def group(size: Column) -> Column:
        return F.floor(4 * F.log(size)).cast("int")

    def keys(low: Column, high: Column, role: int) -> Column:
        return F.transform(F.sequence(group(low), group(high)), lambda g: 2 * g + role)

    n, most = F.col("n"), F.col("most")
    placed = placed.withColumn("most", F.expr(f"{100 + percent} * (n - place) div {percent} - n"))
    own = 2 * group(n)
    larger = F.when(most >= n, keys(n, F.least(most, F.expr(f"100 * n div {percent}")), 1)).otherwise(
        F.array().cast("array<int>"))
    smaller = keys(F.expr(f"({percent} * n + 99) div 100"), F.least(n, most), 0)
    columns = ["token", "_row", "n", "component", "p", "q", "most"]
    outside = placed.filter("component <> main").select(*columns, F.explode(F.concat(larger, smaller)).alias("meet"))
    around = placed.select(*columns, "main", F.explode(
        F.when(most >= n, F.array(own, own + 1)).otherwise(F.array(own + 1))).alias("meet"))
    return (outside.toDF("token", "a", "na", "ca", "pa", "qa", "ma", "meet")
            .join(around.toDF("token", "b", "nb", "cb", "pb", "qb", "mb", "main", "meet"), ["token", "meet"])
            .filter("na <= mb and nb <= ma"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with n_shingles, component_id and is_first, which replace columns of these names.

    component_id is the smallest doc_id that links lead to, itself included;
    is_first marks the one document of each component that it names.
    Two documents are linked if their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; words are runs without
    white space, compared without regard to ASCII case.  A text of fewer words
    is one shingle; one without words, or null, has none and is linked with
    nothing.  Repeated rows are linked like copies.  Sets are compared by
    64-bit hashes of their shingles.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    columns = docs.columns
    docs = number_documents(set_aside(docs))
    texts = docs.select("_row", "text")
    frequent = spark.sparkContext.broadcast(frequent_cells(texts, size))

    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per prefix shingle; a text whose set occurred before in the block only names that text."""
        for block in text_blocks(batches):
            hashes, bounds = shingle_sets(block, size)
            n, row = np.diff(bounds), block.rows.column("_row").to_numpy()
            filled = np.flatnonzero(n)
            digest = np.zeros(len(block), np.uint64)
            digest[filled] = np.add.reduceat(mix64(hashes), bounds[filled]) if len(filled) else 0
            _, first, same = np.unique(np.stack([digest, n.astype(np.uint64)], 1), axis=0,
                                       return_index=True, return_inverse=True)
            source = first[same.ravel()]
            at = prefixes(hashes, bounds, frequent.value, ORDERS[0], percent)
            text = owners(bounds)[at]
            place = np.arange(len(at)) - np.searchsorted(text, text)
            own = source[text] == text
            at, text, place = at[own], text[own], place[own]
            parity = list(parities(hashes, bounds, PARITY_BITS))
            long = np.flatnonzero(n > WIDE_FROM)
            wide: list = [None] * len(block)
            if len(long):
                kept = np.isin(owners(bounds), long)
                for i, x in zip(long, parities(hashes[kept], np.concatenate([[0], np.cumsum(n[long])]), WIDE_BITS)):
                    wide[i] = x
            known = pa.StructArray.from_arrays([
                pa.array(n), pa.array(np.where(n > 0, row[source], row)), pa.array(digest.view(np.int64)),
                pa.array(parity, pa.list_(pa.int64())), pa.array(wide, pa.list_(pa.int64()))], fields=list(FACTS))
            yield pa.record_batch({
                "token": np.concatenate([hashes[at].view(np.int64), mix64(row.astype(np.uint64)).view(np.int64)]),
                "_row": np.concatenate([row[text], row]),
                "place": np.concatenate([place, np.zeros(len(row), np.int64)]).astype(np.int32),
                "facts": pa.concat_arrays([pa.nulls(len(at), known.type), known])})

    by_token = Window.partitionBy("token")
    rows = texts.mapInArrow(frugal(tokens), "token bigint, _row bigint, place int, facts struct<n bigint, twin bigint, digest bigint, "
                                    "parity array<bigint>, wide array<bigint>>")
    found = rows.withColumns({"hub": F.min(F.when(F.col("facts").isNull(), F.col("_row"))).over(by_token),
                              "members": F.count_if(F.col("facts").isNull()).over(by_token)})
    found = write_scratch(found.filter("facts is not null or members > 1"), spark, "prefix-shingles")
    facts = found.filter("facts is not null").select("_row", "facts.*")
    copies = facts.filter("_row <> twin").select(F.col("_row").alias("a"), F.col("twin").alias("b"))
    members = found.filter("facts is null").select("token", "_row", "place", "hub")

    pairs = members.select(F.col("hub").alias("a"), F.col("_row").alias("b")).filter("a <> b").distinct()
    links = write_scratch(_links(pairs, facts, texts, frequent, size, percent).unionByName(copies), spark, "hub-links")
    joined = _components(links)

    # Documents outside the largest component around a shingle are compared with all others around it.
    # Folded to two numbers, the parities are small enough to go along with every shingle.
    folded = [reduce(Column.bitwiseXOR, [F.get("parity", F.lit(i)) for i in range(k, PARITY_BITS // 64, 2)]) for k in (0, 1)]
    place = facts.join(joined, "_row", "left").select(
        "_row", "n", F.coalesce("component", "_row").alias("component"), folded[0].alias("p"), folded[1].alias("q"))
    placed = members.select("token", "_row", "place").join(place, "_row").withColumns({
        "main": F.mode("component", True).over(by_token),
        "mixed": (F.min("component").over(by_token) < F.max("component").over(by_token))}).filter("mixed")
    apart = F.bit_count(F.col("pa").bitwiseXOR(F.col("pb"))) + F.bit_count(F.col("qa").bitwiseXOR(F.col("qb")))
    rest = (meetings(placed, percent).filter("ca <> cb and (cb = main or a < b)").filter(_can_be_similar(apart, percent))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(pairs, ["a", "b"], "left_anti"))
    rest = write_scratch(rest, spark, "other-pairs")
    if rest.limit(1).count():
        more = write_scratch(_links(rest, facts, texts, frequent, size, percent), spark, "other-links")
        joined = _components(links.unionByName(more))
    placed = facts.select("_row", F.col("n").alias("n_shingles")).join(joined, "_row", "left").withColumn(
        "component", F.coalesce("component", "_row"))
    names = docs.select(F.col("_row").alias("component"), F.col("doc_id").alias("component_id"))
    placed = placed.join(names, "component").withColumn("is_first", F.col("_row") == F.col("component")).drop("component")
    return brought_back(docs.join(placed, "_row"), columns, ["n_shingles", "component_id", "is_first"])


def _components(links: DataFrame) -> DataFrame:
    """row and component (its smallest row) of every linked document."""
    ends = links.select(F.col("a").alias("key")).union(links.select("b")).distinct()
    return connected_components(ends, links).select(F.col("key").alias("_row"), F.col("label").alias("component"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document (four-word shingles, 85 percent)."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return similar_documents(docs, size=4, percent=85).select("doc_id", "n_shingles", "component_id")
