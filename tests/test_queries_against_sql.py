"""Test every query that has reference SQL against DuckDB's result for that SQL."""

import importlib
import importlib.util
from concurrent.futures import Future

import pytest

from launchlens.plans.directory import all_queries
from launchlens.runtime import session_settings
from tests.support import assert_same_rows, run_queries, run_sql

QUERIES = all_queries()


def _get_reference_sql(name: str) -> str | None:
    sql_module = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(sql_module) and getattr(
        importlib.import_module(sql_module), name.upper(), None
    )


@pytest.fixture(scope="module")
def results(request, spark, data_case) -> dict[str, Future]:
    """Run the queries for the selected tests and return their futures, keyed by query name."""
    data_dir, settings = data_case
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with session_settings(spark, settings):
        return run_queries(spark, sorted(query_names), data_dir)


@pytest.mark.parametrize("name", list(filter(_get_reference_sql, QUERIES)))
def test_query_matches_sql(data_case, results, name):
    data_dir, _ = data_case
    assert_same_rows(
        results[name].result(), run_sql(_get_reference_sql(name), data_dir)
    )
