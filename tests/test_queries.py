"""Tests that compare queries with their reference SQL in DuckDB, where available, and run all on empty tables."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from dewline.catalog import QUERIES
from dewline.statements import has_statement, get_statement
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


def run_queries_concurrently(
    spark, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Run the queries in a thread pool, since a single query on small tables barely uses one core."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda name: QUERIES[name](spark, data_dir).toArrow(), name
            )
            for name in names
        }


@pytest.fixture(scope="module", params=["awkward_archive", "small_archive"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def selected(request) -> set[str]:
    """Return the query names used by the tests selected for this run."""
    return {
        item.callspec.params.get("name")
        for item in request.session.items
        if hasattr(item, "callspec")
    }


@pytest.fixture(scope="module")
def results(spark, data_dir, selected) -> dict[str, Future]:
    return run_queries_concurrently(
        spark, data_dir, [name for name in QUERIES_WITH_SQL if name in selected]
    )


@pytest.fixture(scope="module")
def empty_results(spark, empty_archive, selected) -> dict[str, Future]:
    return run_queries_concurrently(
        spark, empty_archive, [name for name in QUERIES if name in selected]
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, data_dir, results):
    expected = run_sql(data_dir, get_statement(name))
    assert expected.num_rows, "an empty result would prove nothing"
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(name, empty_results):
    assert empty_results[name].result().num_rows == 0
