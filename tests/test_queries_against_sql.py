"""Check that each query with a reference SQL version matches it, including on edge-case rows."""

from concurrent.futures import Future
from importlib import import_module

import pytest

from tests.comparing import assert_matches_sql
from tests.together import run_concurrently
from towerline.cli import discover_queries

QUERIES = discover_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward) -> dict[str, Future]:
    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, awkward), SQL[name], awkward)

    return run_concurrently(request, compare)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    ("name", "limit"),
    [
        ("link_series_v2", 75),
        ("link_activity_audit", 75),
        ("latency_node_daily", 40),
    ],
)
def test_query_matches_sql_with_hot_keys(spark, awkward, hot_above, name, limit):
    hot_above(limit)
    assert_matches_sql(QUERIES[name](spark, awkward), SQL[name], awkward)


@pytest.mark.parametrize(
    "name", ["cell_kpi_hourly", "db_counter_merge", "stream_tier_peak"]
)
def test_query_matches_sql_with_lookups_too_large_to_broadcast(
    spark, awkward, no_broadcasts, name
):
    assert_matches_sql(QUERIES[name](spark, awkward), SQL[name], awkward)


def test_hop_distance_matches_sql_with_salted_hub_nodes(
    spark, awkward, hot_above, no_broadcasts
):
    hot_above(3)
    name = "device_hop_distance"
    assert_matches_sql(QUERIES[name](spark, awkward), SQL[name], awkward)
