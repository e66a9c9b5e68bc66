"""Shared beginnings of conversations: a trie over their turns, with what sharing saves.

Every distinct turn gets a number, so a conversation becomes a short list of
numbers, and equal conversations become one list with a count.  The lists are
sorted and dealt to shards of neighbouring lists.  Each shard builds a ternary
search tree, median list first so that siblings stay balanced, and adds up
members, leaves and savings from the last node made to the first.  A beginning
that reaches into the next shard exists in both; each shard also sees the list
before and after its own, so it counts only what starts in it, and the figures
of such nodes just add up.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.config import write_scratch
from basketlens.functions.ordering import with_global_position
from basketlens.llm.blocks import frugal, prepare_workers

SHARD = 4096
PIECE_IDS = 50_000

_NODES = ("node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
          "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")


class TurnTree:
    """Ternary search tree of turn lists; node 0 is the empty list and also stands for "no node" in links."""

    def __init__(self):
        self.turn, self.size, self.parent, self.depth = [0], [0], [0], [0]
        self.low, self.high, self.below = [0], [0], [0]

    def _add(self, turn: int, size: int, parent: int) -> int:
        for values, value in ((self.turn, turn), (self.size, size), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.low, 0), (self.high, 0), (self.below, 0)):
            values.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int]) -> int:
        """The node of the whole list, made with all its beginnings where they are missing."""
        node = 0
        for turn, size in zip(turns, sizes):
            links, at = self.below, node
            while links[at] and self.turn[links[at]] != turn:
                at = links[at]
                links = self.low if turn < self.turn[at] else self.high
            if not links[at]:
                links[at] = self._add(turn, size, node)
            node = links[at]
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = [node]
        while node:
            node = self.parent[node]
            found.append(node)
        return found[::-1]


def median_first(n: int) -> Iterator[int]:
    """All of 0..n-1, the middle of every range before its halves."""
    ranges = [(0, n)]
    while ranges:
        a, b = ranges.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            ranges += [(middle + 1, b), (a, middle)]


def common(a: list[int], b: list[int]) -> int:
    """How many first turns two lists share."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def shard_nodes(rows: list[dict], before: list[int] | None, after: list[int] | None) -> Iterator[tuple]:
    """Figures of all nodes of one shard; ``before`` and ``after`` are the neighbouring shards' nearest lists.

    Nodes that a neighbour has too carry a name, the digest of their turns, under which they are to be added up.
    """
    tree, ends = TurnTree(), [0] * len(rows)
    for i in median_first(len(rows)):
        ends[i] = tree.insert(rows[i]["turns"], rows[i]["sizes"])
    n = len(tree.turn)
    members, smallest, leaves, saved, children, digest = [0] * n, [None] * n, [0] * n, [0] * n, [0] * n, [None] * n
    for row, node in zip(rows, ends):
        members[node], smallest[node], digest[node] = row["n_convs"], row["conv_id"], row["ends_sha256"]
        leaves[node] = int(not tree.below[node])
    first, last = rows[0]["turns"], rows[-1]["turns"]
    from_before = tree.path(ends[0])[:common(before, first) + 1] if before is not None else []
    into_after = tree.path(ends[-1])[:common(last, after) + 1] if after is not None else []
    if after is not None and common(last, after) == len(last):
        leaves[ends[-1]] = 0
    names = {}
    for node in itertools.chain(from_before, into_after):
        if node not in names:
            names[node] = hashlib.sha256(names[tree.parent[node]] + b"%d" % tree.turn[node] if node else b"").digest()
    counted = set(from_before)
    for node in range(n - 1, 0, -1):
        parent, starts_here = tree.parent[node], node not in counted
        saved[node] += (members[node] - starts_here) * tree.size[node]
        members[parent] += members[node]
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]
        children[parent] += starts_here
        smallest[parent] = smallest[node] if smallest[parent] is None else min(smallest[parent], smallest[node])
    for node in range(n):
        parent = tree.parent[node]
        known = node and parent not in names
        yield (names.get(node), names.get(parent) if node else None, tree.depth[node], smallest[node],
               smallest[parent] if known else None, members[node], children[node], leaves[node], saved[node], digest[node])


def _shard_table(table: pa.Table) -> pa.Table:
    rows = table.sort_by("position").to_pylist()
    own = [r for r in rows if r["side"] == 0]
    before = rows[0]["turns"] if rows[0]["side"] else None
    after = rows[-1]["turns"] if rows[-1]["side"] else None
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()]
    found = list(shard_nodes(own, before, after)) if own else []
    return pa.table([pa.array([r[i] for r in found], kind) for i, kind in enumerate(kinds)],
                    names=[c.split()[0] for c in _NODES.split(", ")])


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids of each list of turns, in pieces of bounded length."""
    for batch in batches:
        rows = zip(batch.column("list").to_pylist(), batch.column("conv_id").to_pylist())
        pieces = []
        for name, group in itertools.groupby(rows, lambda r: r[0]):
            while ids := [r[1] for r in itertools.islice(group, PIECE_IDS)]:
                pieces.append((name, ids[0], ",".join(map(str, ids))))
        if pieces:
            yield pa.record_batch([pa.array(c) for c in zip(*pieces)], names=["list", "first_id", "ids"])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each list's joined pieces, which come in order; only the running digest is held."""
    name, digest = None, None
    for batch in batches:
        done = []
        for piece in batch.to_pylist():
            if piece["list"] == name:
                digest.update(b",")
            else:
                if name is not None:
                    done.append((name, digest.hexdigest()))
                name, digest = piece["list"], hashlib.sha256()
            digest.update(piece["ids"].encode())
        yield pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())],
                              names=["list", "ends_sha256"])
    if name is not None:
        yield pa.record_batch([pa.array([name]), pa.array([digest.hexdigest()])], names=["list", "ends_sha256"])


def turn_lists(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, its turns as numbers in order, and the bytes of their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    plain = turns.select(
        F.col("conv_id").cast("bigint"), "turn", F.octet_length(text).cast("bigint").alias("size"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)).alias("content"))
    plain = write_scratch(plain.filter("conv_id is not null"), turns.sparkSession, "turns")
    numbers = with_global_position(plain.select("content").distinct(), [F.col("content")], "number")
    numbered = plain.join(numbers, "content").select("conv_id", F.struct("turn", "number", "size").alias("said"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("bigint")).filter("conv_id is not null")
        numbered = numbered.unionByName(silent.distinct(), allowMissingColumns=True)
    said = numbered.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return said.select("conv_id", F.col("said.number").alias("turns"), F.col("said.size").alias("sizes"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` needs conv_id (whole numbers), turn, role and text; other columns
    are ignored.  Turns are ordered by ``turn``, missing numbers first, and equal
    numbers in an order that depends only on their content; repeated rows are
    turns of their own.  A missing role or text counts as empty, and rows without
    conv_id are left out.  ``conversations`` may name conversations without turns
    (conv_id), which are members of the empty beginning.  No rows give no rows.
    The turns of one conversation are held together, at 16 bytes a turn.

    conv_id is the smallest member, parent_conv_id that of the beginning with one
    turn less; n_convs, n_children and n_leaves count members, longer beginnings by
    one turn, and beginnings that no conversation goes on from; saved_tokens is what
    storing shared turns once saves from here on, in bytes of text; ends_sha256 is
    the SHA-256 digest of the comma-joined ids of conversations that end here.
    """
    spark = turns.sparkSession
    prepare_workers(spark)
    named = turn_lists(turns, conversations).withColumn("list", F.unhex(F.sha2(F.array_join("turns", ","), 256)))
    named = write_scratch(named, spark, "turn-lists")
    order = ["list", "conv_id"]
    pieces = (named.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(frugal(_joined_ids), "list binary, first_id bigint, ids string"))
    ends = (pieces.repartition("list").sortWithinPartitions("list", "first_id")
            .mapInArrow(frugal(_digests), "list binary, ends_sha256 string"))
    distinct = named.groupBy("list").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                         F.any_value("turns").alias("turns"), F.any_value("sizes").alias("sizes"))
    placed = with_global_position(distinct.join(ends, "list").drop("list"), [F.col("turns")])

    # The first and last list of each shard are also shown to the shard before and after.
    place, shard = (F.col("position") - 1) % SHARD, F.floor((F.col("position") - 1) / SHARD)
    sides = F.array_compact(F.array(F.lit(0), F.when((place == 0) & (shard > 0), F.lit(-1)),
                                    F.when(place == SHARD - 1, F.lit(1))))
    dealt = placed.withColumn("side", F.explode(sides)).withColumn("shard", shard + F.col("side"))
    own = dealt.groupBy("shard").applyInArrow(_shard_table, _NODES)
    nodes = write_scratch(own, spark, "beginnings")

    totals = [F.min("conv_id").alias("conv_id"), F.lit(None).cast("bigint").alias("parent_conv_id"),
              *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
              F.max("ends_sha256").alias("ends_sha256")]
    merged = write_scratch(nodes.filter("node is not null").groupBy("node", "parent", "depth").agg(*totals), spark,
                           "merged-beginnings")
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_parent"))
    return (nodes.filter("node is null").unionByName(merged).join(parents, "parent", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "merged_parent").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
