"""Exact top-k search by inner product, pruned by segment means and deviations.

Vectors are cut into segments.  For a segment of l components with means m, n
and deviations s, t, two vectors lie at least l * ((m - n)^2 + (s - t)^2)
apart, so their inner product is at most l * (m * n + s * t).  A candidate
whose bound over few long segments stays below a query's k-th best score so
far is dropped; the rest meet the closer bound of many short segments, and only
what survives both is multiplied out.  The result is exact.

Candidates lie in chunks of bounded size, one task each at a time, and the
blocks of queries pass by every chunk.  A chunk returns k rows for a query.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.config import write_scratch
from basketlens.llm.blocks import frugal, prepare_workers

SEGMENTS = (4, 16)
CHUNK_BYTES = 32 << 20
BLOCK_ROWS = 2048
TILE = 64

_PACKED = "ids binary, size int, data binary"


def vector_rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the usable vectors of each length; null, empty and non-finite ones go."""
    length = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(length)), length)
    usable = (length > 0) & (np.bincount(owner[~np.isfinite(flat)], minlength=len(length)) == 0)
    starts = np.cumsum(length) - length
    for size in np.unique(length[usable]):
        rows = np.flatnonzero(usable & (length == size))
        yield rows, flat[starts[rows][:, None] + np.arange(size)]


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        for rows, matrix in vector_rows(batch.column("vector")):
            for a in range(0, len(rows), BLOCK_ROWS):
                part = slice(a, a + BLOCK_ROWS)
                yield pa.record_batch({"ids": [ids[rows[part]].astype(np.int64).tobytes()],
                                       "size": pa.array([matrix.shape[1]], pa.int32()),
                                       "data": [matrix[part].tobytes()]})


def segment_figures(matrix: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, weighted so that a dot product of two rows bounds their inner product."""
    edges = np.unique(np.linspace(0, matrix.shape[1], segments + 1).astype(int))
    length = np.diff(edges)
    mean = np.add.reduceat(matrix, edges[:-1], axis=1) / length
    apart = matrix - np.repeat(mean, length, axis=1)
    deviation = np.sqrt(np.add.reduceat(apart * apart, edges[:-1], axis=1) / length)
    return np.hstack([mean, deviation]) * np.sqrt(np.concatenate([length, length]))


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 levels: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, candidate id and score of the k best candidates of each query, its own id left out.

    ``levels`` holds the candidates' segment figures, coarse to fine.
    """
    bounds = [segment_figures(queries, n) for n in SEGMENTS]
    slack = 1e-9 * np.linalg.norm(queries, axis=1) * np.sqrt((vectors * vectors).sum(axis=1).max())
    worst = np.full(len(queries), -np.inf)
    row, found, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for a in range(0, len(vectors), BLOCK_ROWS):
        left = np.arange(a, min(a + BLOCK_ROWS, len(vectors)))
        for own, theirs in zip(bounds, levels):
            left = left[(own @ theirs[left].T >= (worst - slack)[:, None]).any(axis=0)]
        exact = queries @ vectors[left].T
        exact[query_ids[:, None] == ids[left]] = -np.inf
        q, c = np.nonzero((exact >= worst[:, None]) & (exact > -np.inf))
        row, found, score = (np.concatenate(x) for x in ((row, q), (found, ids[left[c]]), (score, exact[q, c])))
        order = np.lexsort((found, -score, row))
        row, found, score = row[order], found[order], score[order]
        again = np.zeros(len(row), bool)
        again[1:] = (row[1:] == row[:-1]) & (found[1:] == found[:-1]) & (score[1:] == score[:-1])
        row, found, score = row[~again], found[~again], score[~again]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        row, found, score, place = (x[place < k] for x in (row, found, score, place))
        worst[row[place == k - 1]] = score[place == k - 1]
    return row, found, score


def _search(k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, parts, ready = None, {}, {}
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                data = np.frombuffer(row["data"], np.float64).reshape(len(ids), row["size"])
                if row["chunk"] != chunk:
                    chunk, parts, ready = row["chunk"], {}, {}
                if not row["asks"]:
                    parts.setdefault(row["size"], []).append((ids, data))
                    continue
                if row["size"] in parts:
                    # The longest vectors come first: their high scores rule out most of the others.
                    own, vectors = (np.concatenate(x) for x in zip(*parts.pop(row["size"])))
                    order = np.argsort(-(vectors * vectors).sum(axis=1), kind="stable")
                    ready[row["size"]] = vectors[order], own[order], [segment_figures(vectors[order], n) for n in SEGMENTS]
                if row["size"] in ready:
                    for a in range(0, len(ids), TILE):
                        q, found, score = best_matches(data[a:a + TILE], ids[a:a + TILE], *ready[row["size"]], k)
                        yield pa.record_batch({"query_id": ids[a:a + TILE][q], "vec_id": found, "score": score})

    return search


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the k vectors with the highest inner product: query_id, rank, vec_id, score.

    Both tables need ``vec_id`` (whole numbers that name a vector) and
    ``embedding``; other columns are ignored.  Ties go to the smaller vec_id, and
    a vector with the query's own vec_id is no match.  Vectors that are null or
    empty or hold a null or non-finite component take no part, rows without
    vec_id neither; vectors match only others of their length.  A repeated row
    counts once.  Empty tables give no rows.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)

    def packed(rows: DataFrame, name: str) -> DataFrame:
        plain = rows.select(F.col("vec_id").cast("bigint").alias("id"),
                            F.col("embedding").cast("array<double>").alias("vector")).filter("id is not null")
        return write_scratch(plain.mapInArrow(frugal(_pack), _PACKED), spark, name)

    stored, asked = packed(vectors, "search-vectors"), packed(queries, "search-queries")
    size = stored.agg(F.sum(F.length("data"))).first()[0] or 0
    chunks = max(spark.sparkContext.defaultParallelism, -(-size // CHUNK_BYTES))
    dealt = stored.withColumn("chunk", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(chunks)).cast("int"))
    passed = asked.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(int(chunks - 1)))))
    met = (dealt.withColumn("asks", F.lit(False)).unionByName(passed.withColumn("asks", F.lit(True)))
           .repartition(chunks, "chunk").sortWithinPartitions("chunk", "asks"))
    found = met.mapInArrow(frugal(_search(k)), "query_id bigint, vec_id bigint, score double").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantised(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """Components in whole ``steps``-ths, rounded down: scores are then whole numbers, equal on every machine."""
    def whole(x):
        # Doubles from 2^53 on have no fraction, and may lie beyond what floor can return.
        return F.when(F.abs(x * steps) < 2.0**53, F.floor(x * steps).cast("double")).otherwise(x * steps)

    return vectors.withColumn("embedding", F.transform(F.col("embedding").cast("array<double>"), whole))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by whole-number scores."""
    vectors = quantised(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")).select("vec_id", "embedding"))
    return top_matches(vectors, vectors.filter("vec_id % 50 = 0")).withColumn("score", F.col("score").cast("bigint"))
