"""Density-based segmentation (DBSCAN) of standardised customers.

Steps, all as Spark jobs:

1. identical vectors are collapsed into one weighted point (their key is
   the smallest customer_id), so repeated customers never produce a
   quadratic number of pairs;
2. every point belongs to the nearest of some pivots, and is copied to the
   cell of another pivot only if it lies within ``eps`` of the border between
   the two; so each cell holds all neighbours of its own points;
3. a point is core when its neighbours, counted with multiplicity and
   including itself, reach ``min_points``;
4. each cell joins its core points into components and sends on one label per
   point, never the near pairs; a core point copied to other cells links their
   components, and these links are followed until no label changes;
5. a border point joins the smallest cluster among its core neighbours;
   clusters are numbered by their smallest core customer_id.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from basketlens.config import checkpoint, ship_code
from basketlens.functions.ordering import with_global_position
from basketlens.operators.segment import silhouettes


def collapse_identical(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct vectors with weight and key (smallest customer_id), and the customer -> key map."""
    groups = points.groupBy("features").agg(F.min("customer_id").alias("key"), F.count(F.lit(1)).alias("w"))
    members = points.join(groups.select("features", "key"), "features").select("customer_id", "key")
    return groups, members


def near_tiles(a: np.ndarray, b: np.ndarray, eps: float, size: int = 1 << 19) -> Iterator[tuple[int, np.ndarray]]:
    """Whether each point of ``a`` is within ``eps`` of each of ``b``, as (first row, booleans) of bounded size.

    Squared distances come from a matrix product; those that its rounding could
    put on the wrong side of ``eps`` are summed up from the differences.
    """
    if not len(b):
        yield from [(0, np.zeros((len(a), 0), bool))] if len(a) else []
        return
    centre = b.mean(axis=0)
    left, right = a - centre, b - centre
    squares = (right * right).sum(axis=1)
    other = np.column_stack([-2 * right, squares, np.ones(len(b))]).T.copy()
    step = max(1, size // len(b))
    for begin in range(0, len(a), step):
        tile = left[begin:begin + step]
        own = (tile * tile).sum(axis=1)
        beyond = np.column_stack([tile, np.ones(len(tile)), own]) @ other
        beyond -= eps * eps
        near = beyond <= 0
        i, j = np.nonzero(np.abs(beyond, out=beyond) <= 1e-13 * (own.max() + squares.max() + eps * eps))
        if len(i):
            exact = np.zeros(len(i))
            for c in range(a.shape[1]):
                exact += (a[begin + i, c] - b[j, c]) ** 2
            near[i, j] = exact <= eps * eps
        yield begin, near


def local_components(x: np.ndarray, eps: float) -> np.ndarray:
    """For each point the first point that it reaches by steps of at most ``eps``."""
    found, left = np.arange(len(x)), np.arange(len(x))
    while len(left):
        first, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            hit = np.zeros(len(left), bool)
            for _, near in near_tiles(x[front], x[left], eps):
                hit |= near.any(axis=0)
            front, left = left[hit], left[~hit]
            found[front] = first
    return found


def choose_pivots(vectors: DataFrame, cell_size: int, max_pivots: int = 4096) -> np.ndarray:
    """Points chosen by hash, one for about ``cell_size`` points and at most ``max_pivots``, beyond which cells grow."""
    n = min(max_pivots, max(1, math.ceil(vectors.count() / cell_size)))
    chosen = vectors.orderBy(F.xxhash64("key"), "key").limit(n).select("features").collect()
    return np.array([r["features"] for r in chosen], dtype=float)


def pivot_cells(vectors: DataFrame, pivots: np.ndarray, eps: float) -> DataFrame:
    """``vectors`` by cell: each point in its nearest pivot's (``home``) and in those whose border is within ``eps``."""
    def assign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        apart = np.array([np.sqrt(((pivots - p) ** 2).sum(1)) for p in pivots])
        for batch in batches:
            for begin in range(0, len(batch), 512):
                rows = batch.iloc[begin:begin + 512]
                x = np.stack(rows["features"].to_numpy())
                squares = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
                home = squares.argmin(1)
                # Distance to the plane halfway between two pivots, with room for rounding.
                near = squares - squares[np.arange(len(x)), home][:, None] <= 2 * apart[home] * eps + 1e-6
                i, cell = np.nonzero(near)
                yield rows.iloc[i].assign(cell=cell.astype(np.int32), home=cell == home[i])

    ship_code(vectors.sparkSession)
    found = vectors.mapInPandas(assign, StructType(
        [*vectors.schema.fields, StructField("cell", IntegerType()), StructField("home", BooleanType())]))
    # Cells are small but take long, so they are dealt by their number, not by their bytes.
    return found.repartition(2 * len(pivots), "cell")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest key of each vertex's component over undirected ``edges`` (a, b).

    Each round a vertex takes the smallest label among its neighbours, then
    jumps to its label's label (a vertex of the same component), which
    shortens long chains geometrically.  Rounds repeat until no label moves;
    labels are checkpointed every round so the lineage stays short.
    """
    labels = checkpoint(vertices.select("key", F.col("key").alias("label")))
    und = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    und = checkpoint(und)
    while True:
        offers = (und.join(labels.withColumnRenamed("key", "b"), "b")
                  .groupBy("a").agg(F.min("label").alias("offer")))
        hooked = (labels.join(offers.withColumnRenamed("a", "key"), "key", "left")
                  .select("key", F.col("label").alias("_old"),
                          F.least("label", F.coalesce("offer", "label")).alias("label")))
        jumped = (hooked.join(hooked.select(F.col("key").alias("label"), F.col("label").alias("_via")), "label", "left")
                  .select("key", "_old", F.least("label", F.coalesce("_via", "label")).alias("label")))
        nxt = checkpoint(jumped.withColumn("_moved", F.col("label") < F.col("_old")).drop("_old"))
        if nxt.filter("_moved").limit(1).count() == 0:
            return nxt.drop("_moved")
        labels = nxt.drop("_moved")


def dbscan(points: DataFrame, eps: float = 0.5, min_points: int = 5, block_size: int = 8192) -> DataFrame:
    """customer_id, cluster (-1 for noise), is_core and n_neighbours (self included).

    ``block_size`` is the number of points that a cell should have of its own.
    """
    vectors, members = collapse_identical(points)
    vectors = checkpoint(vectors)
    if not vectors.limit(1).count():
        return members.selectExpr("customer_id", "-1 as cluster", "false as is_core", "0L as n_neighbours")
    pivots = choose_pivots(vectors, block_size)

    def count(cell: pd.DataFrame) -> pd.DataFrame:
        x, w, home = np.stack(cell["features"].to_numpy()), cell["w"].to_numpy(), cell["home"].to_numpy()
        several = np.flatnonzero(w > 1)
        sums = [np.count_nonzero(near, axis=1) + near[:, several] @ (w[several] - 1) for _, near in near_tiles(x[home], x, eps)]
        return pd.DataFrame({"key": cell["key"][home], "n_neighbours": np.concatenate([np.zeros(0, np.int64), *sums])})

    def join_up(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("key")
        x, core = np.stack(cell["features"].to_numpy()), cell["is_core"].to_numpy()
        first = local_components(x[core], eps)
        names = cell["key"][core].to_numpy()
        out = [cell[core][["key", "home", "is_core"]].assign(root=names[first])]
        border = cell[cell["home"] & ~core][["key", "home", "is_core"]]
        for begin, near in near_tiles(x[cell["home"].to_numpy() & ~core], x[core], eps):
            i, j = np.nonzero(near)
            pairs = np.unique(np.stack([i + begin, first[j]]), axis=1)
            out.append(border.iloc[pairs[0]].assign(root=names[pairs[1]]))
        return pd.concat(out)

    status = checkpoint(pivot_cells(vectors, pivots, eps).groupBy("cell").applyInPandas(count, "key string, n_neighbours bigint")
                        .withColumn("is_core", F.col("n_neighbours") >= min_points))
    # Only core points count in other cells, and a point without neighbours joins nothing.
    joining = vectors.join(status.filter("is_core or n_neighbours > 1").select("key", "is_core"), "key").select(
        "key", "is_core", "features")
    parts = checkpoint(pivot_cells(joining, pivots, eps).filter("is_core or home").groupBy("cell").applyInPandas(
        join_up, "key string, home boolean, is_core boolean, root string"))
    own = parts.filter("is_core and home").select("key", F.col("root").alias("a"))
    links = (own.join(parts.filter("is_core and not home").select("key", F.col("root").alias("b")), "key")
             .filter("a != b").select("a", "b").distinct())
    roots = connected_components(parts.filter("is_core").select(F.col("root").alias("key")).distinct(), links)
    numbers = with_global_position(roots.select("label").distinct(), [F.col("label")], "_n")
    clusters = roots.join(numbers, "label").select(F.col("key").alias("root"), (F.col("_n") - 1).cast("int").alias("cluster"))
    joined = parts.filter("home").join(clusters, "root").groupBy("key").agg(F.min("cluster").alias("cluster"))
    found = status.join(joined, "key", "left").select(
        "key", F.coalesce("cluster", F.lit(-1)).alias("cluster"), "is_core", "n_neighbours")
    return members.join(found, "key").select("customer_id", "cluster", "is_core", "n_neighbours")


def segmentation_metrics(labels: DataFrame, points: DataFrame) -> DataFrame:
    """Clusters, noise points, all points and the silhouette of the non-noise points."""
    counts = labels.agg(F.count_distinct(F.when(F.col("cluster") != -1, F.col("cluster"))).cast("int").alias("n_clusters"),
                        F.count_if(F.col("cluster") == -1).alias("n_noise"),
                        F.count(F.lit(1)).alias("n_points"))
    n_clusters = counts.first()["n_clusters"]
    if n_clusters < 2:
        return counts.withColumn("silhouette", F.lit(None).cast("double"))
    clustered = points.join(labels.filter(F.col("cluster") != -1).select("customer_id", "cluster"), "customer_id")
    sil = silhouettes(clustered.withColumn("labels", F.array("cluster"))).select("silhouette").scalar()
    return counts.withColumn("silhouette", sil)
