"""Tests that every query with an exact SQL equivalent matches its reference statement run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from callstrata.catalogue import get_all_queries
from callstrata.sqltext import list_statement_names
from tests.support import assert_matches_sql

MAX_CONCURRENT_QUERIES = 6
QUERIES = get_all_queries()
STREAM_RESULTS = {
    "stream_bronze_files": "bronze_call_files",
    "stream_silver_calls": "silver_calls",
    "stream_gold_tower_hour": "gold_tower_hour",
    "stream_closed_hours": "closed_hours",
    "stream_watchlist": "dated_watchlist",
    "stream_drop_alerts": "drop_alerts",
    "stream_broken_sessions": "broken_sessions",
}
STATEMENTS = {
    name: name for name in QUERIES if name in list_statement_names()
} | STREAM_RESULTS
CASES = {
    "awkward": list(STATEMENTS),
    "small_sample": [name for name in STATEMENTS if name not in STREAM_RESULTS],
    "no_calls": list(STATEMENTS),
}


def compare(spark, data_dir, name):
    return assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name]
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Return a future for each selected case. Cases run concurrently because one small query leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["data"], params["name"]) for params in selected_params]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {
            (data, name): pool.submit(
                compare, spark, request.getfixturevalue(data), name
            )
            for data, name in cases
        }


@pytest.mark.parametrize(
    ("data", "name"), [(data, name) for data, names in CASES.items() for name in names]
)
def test_query_matches_reference_sql(comparisons, data, name):
    row_count = comparisons[data, name].result()
    assert row_count > 0 or data == "no_calls"


def test_large_table_plans_match_reference_sql(spark, awkward, as_if_large):
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        futures = {
            name: pool.submit(compare, spark, awkward, name) for name in STATEMENTS
        }
    assert not {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
