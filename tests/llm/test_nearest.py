import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.llm.nearest import embedding_neighbours, quantised, segment_figures, top_matches

SCHEMA = "vec_id long, embedding array<double>, score string, rank int"


def brute_force(vectors, queries, k):
    """Every query against every vector of its length."""
    def usable(v):
        return bool(v) and all(x is not None and np.isfinite(x) for x in v)

    best = {}
    for q, own in queries:
        if q is not None and usable(own):
            scores = {(-float(np.dot(own, v)), i) for i, v in vectors
                      if i is not None and i != q and usable(v) and len(v) == len(own)}
            best.setdefault(q, set()).update(scores)
    return {(q, r, i, -s) for q, scores in best.items() for r, (s, i) in enumerate(sorted(scores)[:k], 1)}


@pytest.mark.parametrize("size", [1, 7, 64])
def test_equals_brute_force(spark, size):
    rng = np.random.default_rng(size)
    centres = rng.integers(-40, 40, (6, size))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.integers(-5, 5, size)]) for i in range(900)]
    rows += [(900 + i, rows[3][1]) for i in range(40)] + rows[:5] * 7
    rows += [(2000, None), (2001, []), (2002, [None] * size), (2003, [float("nan")] * size),
             (2004, [float("inf")] * size), (2005, [1.0] * (size + 1)), (2006, [2.0] * (size + 1)), (None, rows[0][1])]
    vectors = spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA).repartition(7)
    found = top_matches(vectors, vectors.filter("vec_id % 9 = 3 or vec_id >= 2000 or vec_id is null"), 5)
    wanted = brute_force(rows, [r for r in rows if r[0] is None or r[0] % 9 == 3 or r[0] >= 2000], 5)
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_segment_figures_bound_every_inner_product():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(50, 30)), rng.normal(size=(60, 30))
    for segments in (1, 4, 7, 30):
        assert (segment_figures(a, segments) @ segment_figures(b, segments).T >= a @ b.T - 1e-9).all()


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, [1.0], "s", 1)], SCHEMA)
    assert top_matches(none, none).count() == top_matches(some, none).count() == top_matches(none, some).count() == 0
    assert top_matches(some, some).count() == 0


def test_components_are_rounded_down(spark):
    rows = spark.createDataFrame([(1, [0.5, -0.001, None, 1e300], "s", 1)], SCHEMA)
    assert quantised(rows).first()["embedding"] == [128.0, -1.0, None, 256e300]


def test_query_covers_all_embeddings(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>"))
    exact = [(i, v and [None if x is None or not np.isfinite(x) else float(np.floor(256 * x)) for x in v])
             for i, v in rows.collect()]
    wanted = brute_force(exact, [r for r in exact if r[0] % 50 == 0], 5)
    assert {tuple(r) for r in embedding_neighbours(spark, odd).collect()} == wanted
