"""Customer segmentation: feature scaling, k-means, assignment with a saved
model, cluster quality (silhouette, inertia), PCA projection and fold
stability.

Vectors are ``array<double>`` columns.  Statistics whose size is set by the
number of features or clusters (means, deviations, centres, covariance) are
the only things brought to the driver; everything per customer stays in
DataFrames.  The exact Euclidean silhouette is quadratic by definition: each
task works out the distances between two bands of points, block by block with
NumPy, and emits sums per point and label, never pairs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.config import ship_code, small_batches, write_scratch
from basketlens.functions.ordering import with_global_position
from basketlens.operators.kmeans import best_of_starts


def numeric_features(matrix: DataFrame) -> list[str]:
    """Numeric columns of the feature matrix in table order."""
    return [f.name for f in matrix.schema.fields
            if f.name != "customer_id" and f.dataType.typeName() in ("integer", "long", "double", "float", "short")]


def fit_scaler(matrix: DataFrame, features: list[str]) -> tuple[list[float], list[float]]:
    """Mean and population standard deviation of each feature (nulls as 0)."""
    x = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]
    row = matrix.agg(*[F.avg(e).alias(f"m{i}") for i, e in enumerate(x)],
                     *[F.stddev_pop(e).alias(f"s{i}") for i, e in enumerate(x)]).first()
    return ([float(row[f"m{i}"] or 0.0) for i in range(len(features))],
            [float(row[f"s{i}"] or 0.0) for i in range(len(features))])


def scaled_vector(features: list[str], means: list[float], sds: list[float]) -> Column:
    """(x - mean) / sd per feature as an array; a constant feature becomes 0."""
    parts = []
    for c, m, s in zip(features, means, sds):
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        parts.append(F.lit(0.0) if s == 0 else (x - F.lit(m)) / F.lit(s))
    return F.array(*parts)


def standardise(matrix: DataFrame, features: list[str] | None = None) -> DataFrame:
    """customer_id with its standardised feature array."""
    features = features or numeric_features(matrix)
    means, sds = fit_scaler(matrix, features)
    return matrix.select("customer_id", scaled_vector(features, means, sds).alias("features"))


def nearest_centre(centres: list[list[float]], vec: str = "features") -> Column:
    """Label of the nearest centre by squared Euclidean distance, smaller label on ties."""
    cands = []
    for j, c in enumerate(centres):
        cen = F.array(*[F.lit(float(v)) for v in c])
        d = F.aggregate(F.zip_with(F.col(vec), cen, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                        lambda acc, v: acc + v)
        cands.append(F.struct(d.alias("d"), F.lit(j).alias("j")))
    return F.least(*cands).getField("j") if len(cands) > 1 else F.lit(0)


def fit_kmeans(points: DataFrame, k: int, seed: int = 42, max_iter: int = 300) -> KMeansModel:
    """k-means (k-means|| start) run until no centre moves, at most ``max_iter`` rounds."""
    data = points.select(array_to_vector("features").alias("v"))
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="v", predictionCol="p")
    return km.fit(data)


def centres_of(model: KMeansModel) -> list[list[float]]:
    return [list(map(float, c)) for c in model.clusterCenters()]


class SegmentModel:
    """A fitted scaler (means, deviations) and k-means centres with metadata."""

    def __init__(self, features, means, sds, centres, k, seed, saved_at=None, name="customer_segments"):
        self.features, self.means, self.sds = list(features), list(means), list(sds)
        self.centres, self.k, self.seed, self.name = centres, k, seed, name
        self.saved_at = saved_at

    @classmethod
    def fit(cls, matrix: DataFrame, k: int = 5, seed: int = 42, max_iter: int = 300, starts: int = 10,
            features: list[str] | None = None, name: str = "customer_segments") -> "SegmentModel":
        """Fit the scaler, and k-means as the best of ``starts`` runs by total squared distance."""
        features = features or numeric_features(matrix)
        means, sds = fit_scaler(matrix, features)
        pts = matrix.select("customer_id", scaled_vector(features, means, sds).alias("features"))
        centres, _ = best_of_starts(pts, k, starts, seed, max_iter)
        return cls(features, means, sds, centres.tolist(), k, seed, name=name)

    def transform(self, matrix: DataFrame) -> DataFrame:
        """Label rows with the stored scaler and centres (nothing is re-estimated)."""
        return self.label(matrix, ["customer_id"])

    def label(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """The key columns of ``rows`` with the cluster of each row."""
        pts = rows.select(*keys, scaled_vector(self.features, self.means, self.sds).alias("features"))
        return pts.select(*keys, nearest_centre(self.centres).cast("int").alias("cluster"))

    def metadata(self) -> dict:
        return {"name": self.name, "k": self.k, "seed": self.seed, "features": self.features,
                "means": self.means, "sds": self.sds, "centres": self.centres, "saved_at": self.saved_at}

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and its metadata (with a timestamp) as one JSON document."""
        self.saved_at = dt.datetime.now(dt.timezone.utc).isoformat()
        doc = json.dumps(self.metadata())
        spark.createDataFrame([(doc,)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        meta = json.loads(spark.read.text(path).first()[0])
        return cls(meta["features"], meta["means"], meta["sds"], meta["centres"], meta["k"], meta["seed"],
                   meta.get("saved_at"), meta.get("name", "customer_segments"))


def _stat_rows(points: DataFrame, label: str, dim: int) -> DataFrame:
    return points.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col("features")[i]).alias(f"s{i}") for i in range(dim)],
        F.sum(F.aggregate("features", F.lit(0.0), lambda a, v: a + v * v)).alias("q"))


def cluster_stats(points: DataFrame, label: str = "cluster") -> dict[int, tuple[int, np.ndarray, float]]:
    """Per cluster: size, vector sum and sum of squared norms (k x d numbers)."""
    dim = len(points.select("features").first()[0])
    rows = _stat_rows(points, label, dim).collect()
    return {int(r[label]): (int(r["n"]), np.array([r[f"s{i}"] for i in range(dim)], dtype=float), float(r["q"]))
            for r in rows}


def inertia(points: DataFrame, label: str = "cluster") -> DataFrame:
    """Sum of squared distances of points to their own cluster mean."""
    stats = cluster_stats(points, label)
    centres = {c: s / n for c, (n, s, _) in stats.items()}
    cmap = F.create_map(*[x for c, v in centres.items()
                          for x in (F.lit(c), F.array(*[F.lit(float(e)) for e in v]))])
    d = F.aggregate(F.zip_with(F.col("features"), cmap[F.col(label)], lambda a, b: (a - b) * (a - b)),
                    F.lit(0.0), lambda acc, v: acc + v)
    return points.agg(F.sum(d).alias("inertia"), F.count(F.lit(1)).alias("n_points")).select(
        "inertia", F.lit(len(stats)).alias("n_clusters"), "n_points")


def silhouette_squared(points: DataFrame, label: str = "cluster") -> DataFrame:
    """Mean silhouette with squared Euclidean distance, in linear time.

    The mean squared distance from x to cluster C is
    ||x||^2 - 2 x.S_C / n_C + Q_C / n_C, so per-cluster sums (k x d numbers)
    are all each point needs.
    """
    stats = cluster_stats(points, label)
    labels = sorted(stats)
    n_arr = np.array([stats[c][0] for c in labels], dtype=float)
    s_arr = np.stack([stats[c][1] for c in labels])
    q_arr = np.array([stats[c][2] for c in labels])
    index = {c: i for i, c in enumerate(labels)}

    def score(batches):
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({"s": pd.Series([], dtype=float)})
                continue
            x = np.stack(pdf["features"].to_numpy())
            own = np.array([index[int(c)] for c in pdf[label]])
            xx = (x * x).sum(1)
            tot = xx[:, None] * n_arr[None, :] - 2 * x @ s_arr.T + q_arr[None, :]
            n_own = n_arr[own]
            a = np.where(n_own > 1, tot[np.arange(len(x)), own] / np.maximum(n_own - 1, 1), 0.0)
            other = tot / n_arr[None, :]
            other[np.arange(len(x)), own] = np.inf
            b = other.min(1) if len(labels) > 1 else np.zeros(len(x))
            m = np.maximum(a, b)
            s = np.where((n_own > 1) & (m > 0) & np.isfinite(b), (b - a) / np.where(m > 0, m, 1), 0.0)
            yield pd.DataFrame({"s": s})

    ship_code(points.sparkSession)
    per = points.select("features", label).mapInPandas(score, "s double")
    return per.agg(F.avg("s").alias("silhouette"), F.count(F.lit(1)).alias("n_points")).select(
        "silhouette", "n_points", F.lit(len(labels)).alias("n_clusters"))


TILE = 32    # points whose distances to a block are held at once


def _pack(block_size: int):
    """Points as one row per block, ordered by their labels: a block number, vectors and labels as bytes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin in range(0, len(batch), block_size):
                part = batch.slice(begin, block_size)
                x = part.column("features").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(part), -1)
                labels = part.column("labels").flatten().to_numpy(zero_copy_only=False).astype(np.int32).reshape(len(part), -1)
                order = np.lexsort(labels.T)
                yield pa.record_batch({"block": [number], "n": pa.array([len(part)], pa.int32()),
                                       "x": [x[order].tobytes()], "labels": [labels[order].tobytes()]})
                number += 1

    return run


def _places(labels: bytes, names: list[np.ndarray]) -> np.ndarray:
    """Per labelling each point's column among the labels of all labellings."""
    table = np.frombuffer(labels, np.int32).reshape(-1, len(names))
    firsts = np.cumsum([0] + [len(known) for known in names])
    return np.array([firsts[t] + np.searchsorted(known, table[:, t]) for t, known in enumerate(names)])


class _Block:
    """Points of a block and the sums of their distances to the points of each label."""

    def __init__(self, row: dict, names: list[np.ndarray]):
        x, place = np.frombuffer(row["x"]).reshape(row["n"], -1), _places(row["labels"], names)
        square, one = (x * x).sum(axis=1), np.ones(len(x))
        self.number, self.labels = row["block"], row["labels"]
        self.rows, self.columns = np.column_stack([x, one, square]), np.column_stack([-2 * x, square, one])
        # Neighbours with the same labels are summed up as one run, whatever the number of labellings.
        self.runs = np.flatnonzero(np.append(True, (place[:, 1:] != place[:, :-1]).any(axis=0)))
        self.run_of = np.repeat(np.arange(len(self.runs)), np.diff(self.runs, append=len(x)))
        self.members = np.zeros((len(self.runs), sum(map(len, names))))
        self.members[np.arange(len(self.runs)), place[:, self.runs]] = 1
        self.sums = np.zeros((len(x), self.members.shape[1]))

    def meet(self, other: _Block) -> None:
        """Add the distances between all points of two blocks, or of one, to the sums of both sides."""
        columns = other.columns.T.copy()
        back = np.zeros((len(self.runs), len(other.rows)))
        tile = np.empty((TILE, len(other.rows)))
        for begin in range(0, len(self.rows), TILE):
            apart = tile[:len(self.rows) - begin]
            np.matmul(self.rows[begin:begin + TILE], columns, out=apart)
            # Rounding can make a square of nearly 0 negative; abs is much faster than a maximum.
            np.sqrt(np.abs(apart, out=apart), out=apart)
            if other is self:    # a point is at no distance from itself, whatever the rounding
                i = np.arange(len(apart))
                apart[i, begin + i] = 0.0
            self.sums[begin:begin + TILE] += np.add.reduceat(apart, other.runs, axis=1) @ other.members
            if other is not self:
                run = self.run_of[begin:begin + TILE]
                runs = np.arange(run[0], run[-1] + 1)
                back[runs[0]:runs[-1] + 1] += (runs[:, None] == run).astype(float) @ apart
        other.sums += back.T @ self.members

    def result(self) -> pa.RecordBatch:
        return pa.record_batch({"block": [self.number], "labels": [self.labels], "sums": [self.sums.tobytes()]})


def _distance_sums(names: list[np.ndarray]):
    """Each block's sums of distances within one task.

    The task's ``own`` blocks come first and stay.  They meet the blocks that
    follow, or, if none is to follow (``alone``), each other.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = []
        for row in (r for batch in batches for r in batch.to_pylist()):
            block = _Block(row, names)
            if row["own"]:
                own.append(block)
            if row["alone"] or not row["own"]:
                for held in own:
                    held.meet(block)
            if not row["own"]:
                yield block.result()
        for block in own:
            yield block.result()

    return run


def _score(names: list[np.ndarray], sizes: list[np.ndarray]):
    """Per labelling the silhouettes of one block's points, summed up, from all its sums of distances.

    ``names`` and ``sizes`` are each labelling's labels and their numbers of points.
    """
    def run(parts: pa.Table) -> pa.Table:
        place = _places(parts.column("labels")[0].as_py(), names)
        i, first, out = np.arange(place.shape[1]), 0, []
        sums = sum(np.frombuffer(part.as_py()) for part in parts.column("sums")).reshape(len(i), -1)
        for own, size in zip(place, sizes):
            total, own = sums[:, first:first + len(size)], own - first
            n = size[own]
            a = total[i, own] / np.maximum(n - 1, 1)
            means = total / size
            means[i, own] = np.inf
            b = means.min(axis=1)
            most = np.maximum(a, b)
            counts = (n > 1) & np.isfinite(b) & (most > 0)
            out.append(float(((b[counts] - a[counts]) / most[counts]).sum()))
            first += len(size)
        return pa.table({"t": pa.array(range(len(out)), pa.int32()), "s": out, "n": pa.array([len(i)] * len(out), pa.int64())})

    return run


def silhouettes(points: DataFrame, labels: str = "labels", block_size: int = 4096, own_sums: int = 1 << 24) -> DataFrame:
    """Exact mean Euclidean silhouette of each labelling (t) over every pair of points, with their number.

    ``labels`` is an array column with one label per labelling, so several
    labellings share one distance computation.  Points are packed into blocks,
    and blocks are dealt to bands.  Each pair of bands is one task, which works
    out a distance once for both of its points and sends on sums per point and
    label.  Work is O(n^2 d); a task holds one band with its sums, about
    ``own_sums`` numbers, and one other block.  A point is sent once per band, and
    the number of bands follows the cores until a band would outgrow ``own_sums``.
    """
    spark = points.sparkSession
    ship_code(spark)
    base = points.select("features", F.col(labels).cast("array<int>").alias("labels"))
    packed = write_scratch(base.mapInArrow(_pack(block_size), "block bigint, n int, x binary, labels binary"), spark, "point_blocks")
    found = base.select(F.posexplode("labels").alias("t", "label")).groupBy("t", "label").count().orderBy("t", "label").collect()
    names = [np.array([r["label"] for r in found if r["t"] == t]) for t in sorted({r["t"] for r in found})]
    sizes = [np.array([r["count"] for r in found if r["t"] == t], dtype=float) for t in range(len(names))]
    blocks = packed.select("block", (F.length("x") / F.col("n") / 8).alias("dim")).orderBy("block").collect()
    if not blocks:
        return spark.createDataFrame([], "t int, silhouette double, n_points bigint")
    numbers = sizes[0].sum() * (len(found) + 2 * blocks[0]["dim"])
    bands = max(math.ceil(math.sqrt(6 * spark.sparkContext.defaultParallelism)), math.ceil(numbers / own_sums))
    bands = min(len(blocks), bands)
    band_of = spark.createDataFrame([(r["block"], i % bands) for i, r in enumerate(blocks)], "block bigint, band int")
    met = packed.join(F.broadcast(band_of), "block").withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))))
    low, high = F.least("band", "other"), F.greatest("band", "other")
    dealt = met.select("block", "n", "x", "labels", (F.col("band") == low).alias("own"), (low == high).alias("alone"),
                       (high * (high + 1) / 2 + low).cast("int").alias("task"))
    dealt = dealt.repartitionById(bands * (bands + 1) // 2, "task").sortWithinPartitions(F.desc("own"))
    with small_batches(spark):
        sums = dealt.mapInArrow(_distance_sums(names), "block bigint, labels binary, sums binary")
        rows = sums.groupBy("block").applyInArrow(_score(names, sizes), "t int, s double, n bigint").groupBy("t").agg(
            F.sum("s").alias("s"), F.sum("n").alias("n")).collect()
    return spark.createDataFrame([(r["t"], r["s"] / r["n"], r["n"]) for r in rows],
                                 "t int, silhouette double, n_points bigint")


def silhouette_exact(points: DataFrame, label: str = "cluster", block_size: int = 4096) -> DataFrame:
    """Exact mean Euclidean silhouette of one labelling over every pair of points."""
    found = silhouettes(points.withColumn("labels", F.array(F.col(label).cast("int"))), "labels", block_size)
    n_clusters = points.select(F.count_distinct(label)).scalar()
    return found.select("silhouette", "n_points", n_clusters.cast("int").alias("n_clusters"))


def kmeans_sweep(points: DataFrame, ks: list[int], seed: int = 42, max_iter: int = 300) -> DataFrame:
    """Label every point under k-means with each k; labels[t] belongs to ks[t]."""
    labels = []
    for k in ks:
        if k == 1:
            labels.append(F.lit(0))
            continue
        model = fit_kmeans(points, k, seed, max_iter)
        labels.append(nearest_centre(centres_of(model)))
    return points.select("customer_id", "features", F.array(*labels).alias("labels"))


def _cost_per_labelling(labelled: DataFrame, ks: list[int]) -> dict[int, float]:
    costs = {}
    for t, k in enumerate(ks):
        pts = labelled.select("features", F.col("labels")[t].alias("cluster"))
        costs[k] = inertia(pts).first()["inertia"]
    return costs


def elbow_curve(points: DataFrame, ks=range(1, 11), seed: int = 42) -> DataFrame:
    """k-means cost (sum of squared distances to own cluster mean) for each k."""
    ks = list(ks)
    labelled = kmeans_sweep(points, ks, seed).cache()
    costs = _cost_per_labelling(labelled, ks)
    labelled.unpersist()
    spark = points.sparkSession
    return spark.createDataFrame([(k, float(costs[k])) for k in ks], "k int, cost double")


def choose_segment_count(points: DataFrame, ks=range(2, 9), seed: int = 42) -> DataFrame:
    """Silhouette and cost for each k; the best silhouette (smallest k on ties) is chosen."""
    ks = list(ks)
    labelled = kmeans_sweep(points, ks, seed).cache()
    costs = _cost_per_labelling(labelled, ks)
    sil = {r["t"]: r["silhouette"] for r in silhouettes(labelled).collect()}
    labelled.unpersist()
    best = max(ks, key=lambda k: (sil[ks.index(k)], -k))
    spark = points.sparkSession
    return spark.createDataFrame([(k, float(sil[t]), float(costs[k]), k == best) for t, k in enumerate(ks)],
                                 "k int, silhouette double, cost double, chosen boolean")


def pca_projection(points: DataFrame, n_components: int = 2) -> DataFrame:
    """Project points on the leading eigenvectors of their population covariance.

    The d x d covariance comes from one aggregation of cross products; its
    eigen-decomposition is a d x d problem.  Each vector's sign makes its
    largest-magnitude entry positive.
    """
    dim = len(points.select("features").first()[0])
    x = [F.col("features")[i] for i in range(dim)]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(x[i]).alias(f"s{i}") for i in range(dim)]
    aggs += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(dim) for j in range(i, dim)]
    row = points.agg(*aggs).first()
    n = row["n"]
    mean = np.array([row[f"s{i}"] for i in range(dim)]) / n
    cov = np.zeros((dim, dim))
    for i in range(dim):
        for j in range(i, dim):
            cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] / n - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:n_components]
    cols = []
    for r, idx in enumerate(order):
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        proj = sum((x[i] * float(v[i]) for i in range(dim)), F.lit(0.0))
        cols.append(proj.alias(f"pc{r + 1}"))
    return points.select("customer_id", *cols)


def balanced_folds(points: DataFrame, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Fold 0..n-1 from the rank of a seeded hash of customer_id (sizes differ by at most 1)."""
    keyed = points.withColumn("_h", F.xxhash64(F.lit(seed), F.col("customer_id")))
    ranked = with_global_position(keyed, [F.col("_h"), F.col("customer_id")], "_pos")
    return ranked.withColumn("fold", F.pmod(F.col("_pos") - 1, F.lit(n_folds)).cast("int")).drop("_h", "_pos")


def segment_stability_folds(points: DataFrame, k: int = 5, seed: int = 42, n_folds: int = 5) -> DataFrame:
    """Fit on all folds but one, label the held-out fold, score its silhouette."""
    folded = balanced_folds(points, n_folds, seed).cache()
    total = folded.count()
    out = []
    for f in range(n_folds):
        train = folded.filter(F.col("fold") != f)
        test = folded.filter(F.col("fold") == f)
        model = fit_kmeans(train, k, seed)
        labelled = test.select("customer_id", "features", nearest_centre(centres_of(model)).alias("cluster"))
        n_test = test.count()
        sil = silhouette_exact(labelled).first()["silhouette"] if n_test else None
        out.append((f, total - n_test, n_test, None if sil is None else float(sil)))
    folded.unpersist()
    return points.sparkSession.createDataFrame(out, "fold int, n_train bigint, n_test bigint, silhouette double")

