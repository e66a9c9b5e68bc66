"""Model operators against brute-force NumPy versions on small inputs built here.

The points include repeated vectors, a lone cluster member and ties.
"""

import numpy as np
import pytest

from basketlens.operators import density as dn
from basketlens.operators import segment as sg


def _points(spark, rows):
    return spark.createDataFrame([(f"C{i:04d}", [float(v) for v in x], int(c)) for i, (x, c) in enumerate(rows)],
                                 "customer_id string, features array<double>, cluster int")


@pytest.fixture(scope="module")
def cloud():
    rng = np.random.default_rng(7)
    pts = []
    for c, centre in enumerate([(0, 0, 0), (3, 3, 0), (0, 3, 3)]):
        for _ in range(40):
            pts.append((rng.normal(centre, 0.4), c))
    pts += [((0.0, 0.0, 0.0), 0)] * 6            # repeated identical points
    pts.append(((10.0, 10.0, 10.0), 3))          # a cluster of one point
    return pts


def _silhouette(x, lab):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    out = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        m = max(a, b)
        out.append(0.0 if m == 0 else (b - a) / m)
    return float(np.mean(out))


def test_exact_silhouette_equals_brute_force(spark, cloud):
    x = np.array([p[0] for p in cloud], dtype=float)
    lab = np.array([p[1] for p in cloud])
    got = sg.silhouette_exact(_points(spark, cloud), block_size=37).first()
    assert got.n_points == len(x)
    assert got.silhouette == pytest.approx(_silhouette(x, lab), rel=1e-9, abs=1e-9)


def test_silhouettes_of_several_labellings(spark, cloud):
    x = np.array([p[0] for p in cloud], dtype=float)
    lab = np.array([p[1] for p in cloud])
    two = lab // 2 * 7 - 1                       # labels with gaps, one negative
    points = spark.createDataFrame([(f"C{i:04d}", list(map(float, v)), [int(a), int(b)])
                                    for i, (v, a, b) in enumerate(zip(x, lab, two))],
                                   "customer_id string, features array<double>, labels array<int>")
    blocks = sg.silhouettes(points.repartition(3), block_size=11, own_sums=200)
    got = {r.t: r.silhouette for r in blocks.collect()}
    assert got == {0: pytest.approx(_silhouette(x, lab), rel=1e-9), 1: pytest.approx(_silhouette(x, two), rel=1e-9)}


def test_two_blocks_share_their_distances():
    rng = np.random.default_rng(3)
    names = [np.arange(3), np.arange(2)]
    points = [rng.normal(size=(n, 4)) for n in (70, 45)]
    labels = [np.sort(rng.integers(0, 6, len(x))) for x in points]
    blocks = [sg._Block({"block": i, "n": len(x), "x": x.tobytes(),
                         "labels": np.column_stack([lab // 2, lab % 2]).astype(np.int32).tobytes()}, names)
              for i, (x, lab) in enumerate(zip(points, labels))]
    blocks[0].meet(blocks[1])
    apart = np.linalg.norm(points[0][:, None] - points[1][None], axis=2)
    members = [np.column_stack([np.eye(3)[lab // 2], np.eye(2)[lab % 2]]) for lab in labels]
    assert np.allclose(blocks[0].sums, apart @ members[1])
    assert np.allclose(blocks[1].sums, apart.T @ members[0])


def test_squared_silhouette_equals_brute_force(spark, cloud):
    x = np.array([p[0] for p in cloud], dtype=float)
    lab = np.array([p[1] for p in cloud])
    d = ((x[:, None] - x[None]) ** 2).sum(-1)
    vals = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            vals.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        vals.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    got = sg.silhouette_squared(_points(spark, cloud)).first()
    assert got.silhouette == pytest.approx(np.mean(vals), rel=1e-7, abs=1e-9)


def test_dbscan_equals_brute_force(spark, cloud):
    x = np.array([p[0] for p in cloud], dtype=float)
    pts = _points(spark, cloud).drop("cluster")
    got = {r.customer_id: r for r in dn.dbscan(pts, eps=0.5, min_points=5, block_size=29).collect()}
    ids = [f"C{i:04d}" for i in range(len(x))]
    nb = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1)) <= 0.5
    core = nb.sum(1) >= 5
    assert [got[i].n_neighbours for i in ids] == list(nb.sum(1))
    assert [got[i].is_core for i in ids] == list(core)
    comp = {}
    for a in np.nonzero(core)[0]:
        seen, stack = {a}, [a]
        while stack:
            v = stack.pop()
            for w in np.nonzero(nb[v] & core)[0]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        comp[a] = min(ids[s] for s in seen)
    order = {k: n for n, k in enumerate(sorted(set(comp.values())))}
    for k, i in enumerate(ids):
        if core[k]:
            want = order[comp[k]]
        else:
            cs = [order[comp[b]] for b in np.nonzero(nb[k] & core)[0]]
            want = min(cs) if cs else -1
        assert got[i].cluster == want


def test_dbscan_joins_a_chain_across_cells(spark):
    """Two long rows of points, each a single cluster although it runs through many cells."""
    rows = [((0.4 * i, y, 0.0), 0) for y in (0.0, 2.0) for i in range(150)]
    got = dn.dbscan(_points(spark, rows).drop("cluster"), eps=0.5, min_points=3, block_size=10).collect()
    assert {(int(r.customer_id[1:]) // 150, r.cluster) for r in got} == {(0, 0), (1, 1)}
    assert len(got) == 300 and sum(not r.is_core for r in got) == 4
    assert dn.dbscan(_points(spark, rows).drop("cluster").limit(0)).count() == 0


def test_inertia_and_nearest_centre(spark, cloud):
    pts = _points(spark, cloud)
    x = np.array([p[0] for p in cloud], dtype=float)
    lab = np.array([p[1] for p in cloud])
    want = sum(((x[lab == c] - x[lab == c].mean(0)) ** 2).sum() for c in set(lab))
    assert sg.inertia(pts).first().inertia == pytest.approx(want, rel=1e-9)
    model = sg.fit_kmeans(pts, 3, seed=42)
    labelled = pts.select("features", sg.nearest_centre(sg.centres_of(model)).alias("cluster")).collect()
    lab2 = np.array([r.cluster for r in labelled])
    xs = np.array([r.features for r in labelled])
    means = {c: xs[lab2 == c].mean(0) for c in set(lab2)}
    for xi, li in zip(xs, lab2):
        own = ((xi - means[li]) ** 2).sum()
        assert all(own <= ((xi - m) ** 2).sum() * (1 + 1e-6) + 1e-12 for m in means.values())


def test_components_of_a_long_chain(spark):
    keys = [f"K{i:04d}" for i in range(200)]
    order = keys[::-1]
    verts = spark.createDataFrame([(k,) for k in keys] + [("Z1",), ("Z2",)], "key string")
    edges = spark.createDataFrame([(order[i], order[i + 1]) for i in range(199)] + [("Z1", "Z2")], "a string, b string")
    got = {r.key: r.label for r in dn.connected_components(verts, edges).collect()}
    assert all(got[k] == "K0000" for k in keys)
    assert got["Z1"] == got["Z2"] == "Z1"


def test_near_points_are_exact_at_the_border():
    """Distances of exactly eps count, also among points that lie far out, where a matrix product is rounded."""
    rng = np.random.default_rng(3)
    a = rng.integers(-40, 40, (300, 3)) * 0.125 + np.array([4096.0, 0, 0])
    b = np.concatenate([a[:200] + [0.5, 0, 0], a[100:] + [0, 0.5 + 2 ** -40, 0], a[:5] * 50])
    near = np.concatenate([tile for _, tile in dn.near_tiles(a, b, 0.5, size=4000)])
    assert (near == (((a[:, None] - b[None]) ** 2).sum(-1) <= 0.25)).all() and near[range(200), range(200)].all()
    assert [tile.shape for _, tile in dn.near_tiles(a, b[:0], 0.5)] == [(300, 0)]
