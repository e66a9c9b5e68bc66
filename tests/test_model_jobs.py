"""Laws of the model jobs on the sample tables (no fixed output exists for them)."""

import numpy as np
import pytest
from basketlens.operators.features import customer_sample
from basketlens.plans import features, segment


@pytest.fixture(scope="module")
def points(spark, sf001):
    rows = segment.standardise_features(spark, sf001).collect()
    return {r.customer_id: np.array(r.features) for r in rows}


def test_segments_are_a_lloyd_fixed_point(spark, sf001, points):
    labels = {r.customer_id: r.cluster for r in segment.segment_customers(spark, sf001).collect()}
    assert set(labels) == set(points)
    assert set(labels.values()) == set(range(5))
    ids = sorted(points)
    x = np.stack([points[i] for i in ids])
    lab = np.array([labels[i] for i in ids])
    means = np.stack([x[lab == c].mean(0) for c in range(5)])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    own = d[np.arange(len(x)), lab]
    assert np.all(own <= d.min(1) * (1 + 1e-6) + 1e-9)
    again = {r.customer_id: r.cluster for r in segment.assign_segments(spark, sf001).collect()}
    assert again == labels


def test_model_round_trip(spark, sf001):
    rows = segment.model_save_load(spark, sf001).collect()
    assert rows and all(r.cluster_before == r.cluster_after for r in rows)


def test_elbow_and_segment_count(spark, sf001, points):
    x = np.stack(list(points.values()))
    total = ((x - x.mean(0)) ** 2).sum()
    elbow = sorted(segment.elbow_curve(spark, sf001).collect())
    assert [r.k for r in elbow] == list(range(1, 11))
    assert elbow[0].cost == pytest.approx(total, rel=1e-9)
    assert all(r.cost >= 0 for r in elbow)
    rows = sorted(segment.choose_segment_count(spark, sf001).collect())
    assert [r.k for r in rows] == list(range(2, 9))
    assert sum(r.chosen for r in rows) == 1
    best = max(rows, key=lambda r: (r.silhouette, -r.k))
    assert best.chosen and all(-1 <= r.silhouette <= 1 and r.cost >= 0 for r in rows)


def test_pca_laws(spark, sf001, points):
    pcs = segment.pca_projection(spark, sf001).collect()
    p1 = np.array([r.pc1 for r in pcs])
    p2 = np.array([r.pc2 for r in pcs])
    x = np.stack(list(points.values()))
    top = np.linalg.eigvalsh(np.cov(x.T, bias=True))[-1]
    assert abs(p1.mean()) < 1e-6 and abs(p2.mean()) < 1e-6
    assert abs(np.mean(p1 * p2)) < 1e-6 * max(1.0, top)
    assert p1.var() == pytest.approx(top, rel=1e-6)


def test_stability_folds(spark, sf001, points):
    rows = sorted(segment.segment_stability_folds(spark, sf001).collect())
    assert [r.fold for r in rows] == list(range(5))
    n = len(points)
    assert all(r.n_train + r.n_test == n for r in rows)
    assert sum(r.n_test for r in rows) == n
    assert max(r.n_test for r in rows) - min(r.n_test for r in rows) <= 1
    assert all(-1 <= r.silhouette <= 1 for r in rows)


def _check_top_n(recs, inter):
    per = {}
    for r in recs:
        per.setdefault(r.customer_id, []).append((r.rank, r.score))
    n_products = inter.select("product_id").distinct().count()
    assert set(per) == {r.customer_id for r in inter.select("customer_id").distinct().collect()}
    for rows in per.values():
        rows.sort()
        assert [k for k, _ in rows] == list(range(1, min(10, n_products) + 1))
        assert all(a[1] >= b[1] for a, b in zip(rows, rows[1:]))


def test_customer_sample_is_nested_and_stable(spark, sf001):
    a = {r.customer_id for r in features.customer_sample(spark, sf001, n=100).collect()}
    b = {r.customer_id for r in features.customer_sample(spark, sf001, n=101).collect()}
    c = {r.customer_id for r in features.customer_sample(spark, sf001, n=100, seed=7).collect()}
    assert len(a) == 100 and len(b) == 101 and a < b and a != c
    df = features.feature_matrix_all(spark, sf001).repartition(7)
    assert {r.customer_id for r in customer_sample(df, 100).collect()} == a


def test_top_active_customers(spark, sf001):
    rows = features.top_active_customers(spark, sf001, n=25).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 26))
    assert rows[0].customer_id == "C0000000000"
    assert all((a.n_purchases, b.customer_id) >= (b.n_purchases, a.customer_id) for a, b in zip(rows, rows[1:]))
