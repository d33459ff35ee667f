"""Tests that each named query matches its reference SQL, if it has one."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from pollhouse.catalog import get_reference_sql, get_named_queries
from tests.comparing import assert_matches_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
# Queries that use salting to spread a skewed node's join pairs across tasks.
QUERIES_WITH_LANES = ["response_cpu_band_join", "response_poll_load"]


@pytest.fixture(scope="class")
def comparisons(spark, request):
    """Submit all selected comparisons to a thread pool; serial runs would leave most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for item in request.session.items:
            if item.cls is request.cls:
                name, tables = (item.callspec.params[key] for key in ("name", "tables"))
                args = QUERIES[name], spark, request.getfixturevalue(tables)
                futures[name, tables] = pool.submit(assert_matches_sql, *args)
        yield futures
        pool.shutdown(cancel_futures=True)


class TestAgainstSql:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    @pytest.mark.parametrize(
        "tables", ["small_tables", "awkward_tables", "empty_tables"]
    )
    def test_query(self, comparisons, name, tables):
        comparisons[name, tables].result()


def test_every_query_has_docstring():
    assert all(inspect.getdoc(query) for query in QUERIES.values())
