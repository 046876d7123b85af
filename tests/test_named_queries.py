"""Tests that compare named queries with their reference SQL on generated, edge-case and empty data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from hellometer.named_queries import discover_queries
from hellometer.statements import get_query_sql
from tests.comparing import assert_same_table, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]


@pytest.fixture(scope="module")
def folders(data_folder, odd_folder, empty_folder) -> dict[str, str]:
    return {
        "generated": data_folder("sf0.001"),
        "odd": odd_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected queries, running six at once since one leaves most cores idle on small inputs."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)

    def run_query(name: str, data: str):
        return QUERIES[name](spark, folders[data]).toArrow()

    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["generated", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, data):
    assert_same_table(
        results[name, data].result(),
        run_sql(get_query_sql(QUERIES[name]), folders[data]),
    )


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_returns_rows_only_for_non_empty_input(
    results, name, data
):
    assert (results[name, data].result().num_rows > 0) == (data == "odd")
