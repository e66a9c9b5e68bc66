"""Cleaning and mapping helpers on rows built here, checked against direct computations."""

import numpy as np
from basketlens.plans import sources
from tests.compare import duck


def test_mapping_summary_samples(spark, sf001):
    got = {r.target: r for r in sources.mapping_summary(spark, sf001).collect()}
    for target, row in got.items():
        if row.source_column is None:
            assert row.samples == [] and not row.mapped
            continue
        want = duck(sf001, f"SELECT DISTINCT {row.source_column} AS v FROM partner_feed "
                           f"WHERE {row.source_column} IS NOT NULL ORDER BY v COLLATE \"C\" LIMIT 3")["v"].tolist()
        assert row.samples == want and row.mapped
    assert {t for t, r in got.items() if r.required} == {"transaction_id", "customer_id", "product_id", "date", "amount"}
