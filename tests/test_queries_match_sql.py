"""Check that each query with a DuckDB reference statement returns the same result as that statement."""

import importlib

import pytest

from tests.comparing import assert_matches_sql

PACKAGES = ("ingest", "reports", "profiling", "lake", "streaming", "plans")


def get_sql_test_cases():
    for package in PACKAGES:
        sql_module = importlib.import_module(f"signalmill.{package}.duckdb_sql")
        for name, query in vars(
            importlib.import_module(f"signalmill.{package}.queries")
        ).items():
            if callable(query) and hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(get_sql_test_cases()))
def test_query_matches_duckdb_on_sample_data(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(("query", "sql"), list(get_sql_test_cases()))
def test_query_matches_duckdb_on_dirty_data_with_many_blocks(
    spark, many_blocks, rough_dir, query, sql
):
    assert_matches_sql(query(spark, rough_dir), sql, rough_dir)
