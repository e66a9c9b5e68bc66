"""Approximate jobs stay within their stated error against exact values computed with SQL."""

import math

import pytest

from basketlens.plans import quality as jobs
from tests.compare import duck

CUR = ("WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id "
       "ORDER BY ingested_at DESC) AS rn FROM purchases) WHERE rn = 1) ")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_customers_per_product(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = duck(d, CUR + "SELECT product_id, count(*) AS r, count(DISTINCT customer_id) AS c FROM cur "
                          "WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id")
    want = {r.product_id: (r.r, r.c) for r in exact.itertuples()}
    got = jobs.approx_distinct_customers_per_product(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        rows, c = want[r.product_id]
        assert r.exact_rows == rows
        if c < 100:
            assert r.approx_customers == c
        else:
            assert abs(r.approx_customers - c) <= 0.10 * c


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_key_duplicate_estimates(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = {(r.table, r.column): r.n_distinct for r in jobs.key_duplicate_fraction(spark, d).collect()}
    for r in jobs.approx_key_duplicate_fraction(spark, d).collect():
        want = exact[(r.table, r.column)]
        assert abs(r.n_distinct_est - want) <= 0.05 * want


def _rank_ok(values, v, q, n):
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    tol = max(1, 0.01 * n)
    return v in values and (lo - tol <= q * n <= hi + tol)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_spend_quantiles_rank_error(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = duck(d, CUR + "SELECT coalesce(lower(trim(k.category)), 'unknown') AS category, c.amount FROM cur c "
                         "LEFT JOIN catalogue k ON c.product_id = k.product_id WHERE c.amount IS NOT NULL")
    by_cat = {}
    for r in rows.itertuples():
        by_cat.setdefault(r.category, []).append(r.amount)
    for r in jobs.approx_spend_quantiles(spark, d).collect():
        vals = sorted(by_cat[r.category])
        assert r.n == len(vals)
        assert r.p10 <= r.p50 <= r.p90
        for v, q in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)):
            assert _rank_ok(vals, v, q, len(vals))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_median_impute_fills_only_nulls(spark, request, folder):
    d = request.getfixturevalue(folder)
    raw = duck(d, CUR + "SELECT transaction_id, quantity::DOUBLE AS quantity, unit_price, amount FROM cur")
    got = {r.transaction_id: r for r in jobs.approx_median_impute(spark, d).collect()}
    for col in ("quantity", "unit_price", "amount"):
        vals = sorted(v for v in raw[col] if not math.isnan(v))
        fills = set()
        for r in raw.itertuples():
            g = getattr(got[r.transaction_id], col)
            v = getattr(r, col)
            if math.isnan(v):
                fills.add(g)
            else:
                assert g == v
        assert len(fills) <= 1
        for m in fills:
            assert _rank_ok(vals, m, 0.5, len(vals))
