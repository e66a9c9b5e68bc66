"""Source helpers that need no data: URI forms, format by extension, guards, names, auto-mapping."""

import pytest
from basketlens.sources import jdbc


@pytest.mark.parametrize("q", ["DROP TABLE t", "select 1; delete from t", "INSERT INTO t VALUES (1)",
                               "with x as (select 1) delete from t", "update t set a = 1"])
def test_writing_statements_are_refused(q):
    with pytest.raises(ValueError):
        jdbc.check_read_only(q)


def test_reading_statements_pass():
    assert jdbc.check_read_only("SELECT * FROM purchases WHERE note = 'drop'; ").startswith("SELECT")
    assert jdbc.check_read_only("-- comment\nWITH a AS (SELECT 1) SELECT * FROM a")


@pytest.mark.parametrize("name", ["purchases", "sales.purchases", "_t1"])
def test_plain_table_names(name):
    assert jdbc.check_table_name(name) == name


@pytest.mark.parametrize("name", ["p; drop table x", "p--", "a.b.c", "1abc", "p q"])
def test_other_table_names_are_refused(name):
    with pytest.raises(ValueError):
        jdbc.check_table_name(name)


@pytest.mark.parametrize("query", [
    "SELECT '--'; DROP TABLE t", "SELECT 1 /* ' */; DROP TABLE t --'", "SELECT $$'$$; DROP TABLE t; --'", "SELECT '\\'; DROP TABLE t; --'",
    "SELECT 1 /*! ; DROP TABLE t */", "SELECT \"'\"; DROP TABLE t; --'", "SELECT 1 # '\n; DROP TABLE t; -- '", "SELECT 'open"])
def test_quotes_and_comments_hide_no_writing(query):
    with pytest.raises(ValueError):
        jdbc.check_read_only(query)


def test_quoted_signs_are_no_comments():
    for query in ("SELECT '--', \"/*\" FROM t", "SELECT 'it''s; fine' -- drop table t"):
        assert jdbc.check_read_only(query) == query
