"""Every report with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.compare import diff, duckdb_rows, multiset, spark_rows
from tripwise.plans import catalog
from tripwise.plans.sql import report_sql

SQL = report_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(spark, tables_small, name):
    got_cols, got = spark_rows(getattr(catalog, name)(spark, tables_small))
    want_cols, want = duckdb_rows(tables_small, SQL[name])
    assert got_cols == want_cols
    g, w = multiset(got), multiset(want)
    assert g == w, diff(g, w)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_odd_rows(spark, tables_odd, name):
    got_cols, got = spark_rows(getattr(catalog, name)(spark, tables_odd))
    want_cols, want = duckdb_rows(tables_odd, SQL[name])
    assert got_cols == want_cols
    g, w = multiset(got), multiset(want)
    assert g == w, diff(g, w)
