"""Check that each built-in query with a reference SQL statement returns the same columns, types and rows."""

import importlib
import importlib.util

import pytest

from tests.comparison import assert_matches_sql
from tillwatch.cli import discover_queries

QUERIES = discover_queries()


def _sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if _sql(name)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_messy_tables(spark, messy_dir, name):
    assert_matches_sql(QUERIES[name](spark, messy_dir), messy_dir, _sql(name))


@pytest.mark.parametrize("name", ["dq_gate", "csv_typed_load", "dashboard_export"])
def test_query_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_matches_sql(QUERIES[name](spark, small_dir), small_dir, _sql(name))
