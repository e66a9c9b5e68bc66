"""Readers keep every row and column of deliveries that differ in form."""

import gzip

import pytest
from basketlens.plans.sources import auto_map_columns, normalise_column_names
from basketlens.sources.jdbc import check_read_only


def test_database_query_is_sent_unchanged():
    query = "SELECT replace(name, 'a;b', 'set') AS n FROM t WHERE date >= DATE '2023-07-01'"
    assert check_read_only(query) == query
    for bad in ("DELETE FROM t", "WITH x AS (DELETE FROM t RETURNING *) SELECT * FROM x", "WITH x AS (SELECT 1) UPDATE t SET a = 1",
                "SELECT 1; DROP TABLE t", "SELECT * INTO copy FROM t"):
        with pytest.raises(ValueError):
            check_read_only(bad)
