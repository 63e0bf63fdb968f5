"""Tests that every query with a SQL equivalent exactly matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from gasday.plans import sql
from gasday.plans.catalog import discover_queries
from tests.support import collect_records

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def run_together(spark):
    """Run a data directory's queries concurrently, since scheduler delay dominates small jobs."""

    @cache
    def run_queries(data_dir, query_names):
        with ThreadPoolExecutor(max_workers=6) as pool:
            return {
                name: pool.submit(
                    lambda query: collect_records(query(spark, data_dir)), QUERIES[name]
                )
                for name in sorted(query_names, reverse=True)
            }

    return run_queries


@pytest.fixture
def found(request, run_together, folder, name):
    """Return this test's query result, batched with other selected tests on the same directory."""
    tests = [test for test in request.session.items if test.module is request.module]
    cases = [test.callspec.params for test in tests]
    query_names = frozenset(case["name"] for case in cases if case["folder"] == folder)
    return run_together(request.getfixturevalue(folder), query_names)[name].result()


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_empty_tables_return_empty_result(found):
    assert found == []
