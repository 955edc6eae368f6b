"""Task size must stay bounded as links are added, regardless of the session's partition count."""

import re
from collections.abc import Iterator
from datetime import date

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tests.building import make_df, explain_plan
from towerline import scratch
from towerline.jobs import bandwidth as jobs
from towerline.jobs import link_matrix
from towerline.operators import timeseries
from towerline.operators.partitions import TASK_ROWS_SETTING
from towerline.plans import bandwidth, link_load, link_series
from towerline.plans.catalog import TIERS, get_latest_catalog

LINKS, POLLS, TASK_ROWS = 600, 8, 120
# Two directions per poll, with 2x headroom for hash partitioning skew.
MAX_ROWS_PER_TASK = 2 * TASK_ROWS * 2


@pytest.fixture
def feeds(spark) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield a synthetic day of hourly polls at a constant 10 Mbit/s, and its link catalog."""
    traffic = spark.range(LINKS * POLLS).selectExpr(
        f"id DIV {POLLS} AS devif",
        "DATE '2025-04-07' AS file_date",
        f"format_string('2025-04-07 %02d:00:00', id % {POLLS}) AS sample_time",
        *(f"1e7 AS {rate}" for rate in link_series.RATE_COLUMNS),
        *(f"'port' AS {name}" for name in ("devname", "ifname", "ifalias")),
        "1 AS ifadmin",
    )
    base_row = {
        "file_name": "network_headers_v1.csv",
        "extremo_a": "router",
        "capacidad": 100.0,
    }
    catalog_rows = [
        {**base_row, "devif": n, "instancia_0": f"T{n % 20}"} for n in range(LINKS)
    ]
    spark.conf.set(TASK_ROWS_SETTING, str(TASK_ROWS))
    # Disable automatic broadcasts so joins are planned as they would be for large tables.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Materialize like a real feed, or Spark would constant-fold the date out of the grouping keys.
    yield scratch.staged(traffic), make_df(spark, "link_catalog", catalog_rows)
    spark.conf.unset(TASK_ROWS_SETTING)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def max_partition_rows(df: DataFrame, partition_key: Column) -> int:
    return (
        df.select(partition_key.alias("part"))
        .groupBy("part")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def max_shuffle_partitions(df: DataFrame) -> int:
    return max(
        map(int, re.findall(r"hashpartitioning\(.*, (\d+)\), ", explain_plan(df)))
    )


def test_daily_series_are_labelled_and_aggregated_in_small_tasks(feeds, warehouse):
    labelled_df = jobs.store_labelled_series(*feeds, warehouse, "v3")
    assert max_partition_rows(labelled_df, F.input_file_name()) <= MAX_ROWS_PER_TASK
    levels = list(dict.fromkeys(bandwidth.SUBTOTAL_LEVELS.values()))
    totals = bandwidth.aggregate_hierarchy(
        labelled_df, labelled_df, "file_date", levels, width=1
    )
    assert max_shuffle_partitions(totals) >= 2 * LINKS * POLLS / TASK_ROWS
    assert totals.agg(F.max("bw_mbps")).first()[0] == 10 * LINKS


def test_weekly_bandwidth_is_aggregated_in_small_tasks(
    spark, feeds, warehouse, monkeypatch
):
    jobs.store_labelled_series(*feeds, warehouse, "v3")
    partition_counts = []
    original_checkpointed = bandwidth.checkpointed

    def checkpointed_spy(df: DataFrame) -> DataFrame:
        partition_counts.append(max_shuffle_partitions(df))
        return original_checkpointed(df)

    monkeypatch.setattr(bandwidth, "checkpointed", checkpointed_spy)
    tier_totals = jobs.report_weekly_bandwidth(spark, warehouse).filter("total = 7")
    assert max(partition_counts) >= 2 * LINKS * POLLS / TASK_ROWS
    assert [(row.capacidad, row.bw_mbps) for row in tier_totals.collect()] == [
        (3000, 300)
    ] * 40


@pytest.fixture
def crowded_hour(spark, feeds) -> DataFrame:
    """Build one labelled hour in which 30 links of a single tier each carry 1, 2, ... 12 Mbit/s."""
    series = spark.range(LINKS * 12).selectExpr(
        "DATE '2025-04-07' AS file_date",
        "id DIV 12 AS devif",
        "'IN' AS direccion",
        "make_timestamp_ntz(2025, 4, 7, 9, id % 12 * 5, 0) AS slot",
        "id % 12 + 1d AS mbps",
    )
    tier_catalog = get_latest_catalog(feeds[1]).filter("devif % 20 = 0")
    return scratch.staged(
        bandwidth.attach_catalog(series, tier_catalog, [date(2025, 4, 7)], width=1)
    )


def test_skewed_tier_hour_is_aggregated_across_multiple_tasks(
    crowded_hour, monkeypatch
):
    group_sizes = []
    original_spread = bandwidth.spread

    def spread_spy(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
        group_sizes.append(max_partition_rows(df, F.struct(*keys)))
        return original_spread(df, keys, rows)

    monkeypatch.setattr(bandwidth, "spread", spread_spy)
    levels = [TIERS, (*TIERS, "extremo_a"), ("instancia_0",)]
    totals = bandwidth.aggregate_hierarchy(
        crowded_hour, crowded_hour, "file_date", levels, width=1
    )
    assert max(group_sizes) <= TASK_ROWS
    assert (
        max_shuffle_partitions(totals) >= len(levels) * crowded_hour.count() / TASK_ROWS
    )
    peaks = bandwidth.coincident_peak(totals, "file_date")
    assert [row.bw_mbps for row in peaks.collect()] == [30 * 12] * 4


def test_subtotals_use_small_tasks_without_catalog_broadcast(
    crowded_hour, no_broadcasts
):
    levels = [TIERS, (*TIERS, "extremo_a"), ("instancia_0",)]
    totals = bandwidth.aggregate_hierarchy(
        crowded_hour, crowded_hour, "file_date", levels, width=1
    )
    # Only the final shuffle, of pre-aggregated sums and peaks, uses the session's partition count.
    implicit_shuffles = re.findall(
        r"Exchange\nInput (.*)\n.*ENSURE_REQUIREMENTS", explain_plan(totals)
    )
    assert sum("slot" in columns for columns in implicit_shuffles) == 1
    peaks = bandwidth.coincident_peak(totals, "file_date")
    assert [row.bw_mbps for row in peaks.collect()] == [30 * 12] * 4


def test_weekly_tier_utilization_merges_days_in_small_tasks(feeds):
    catalog = get_latest_catalog(feeds[1])
    series = link_series.series_v2(feeds[0], catalog)
    late_series = series.withColumns(
        {"file_date": F.date_add("file_date", 1), "mbps": F.lit(20.0)}
    )
    weekly_df = link_load.weekly_tier_utilization(
        series.unionByName(late_series), catalog
    )
    assert max_shuffle_partitions(weekly_df) >= 4 * LINKS * POLLS / TASK_ROWS
    actual = weekly_df.select("links", "capacidad", "bw_mbps", "sum_of_peaks").collect()
    assert list(map(tuple, actual)) == [(30, 3000, 600, 600)] * 40


def test_daily_matrix_is_written_in_small_tasks(spark, feeds, warehouse):
    days = link_matrix.export_matrices(
        jobs.store_link_series(*feeds, warehouse), warehouse
    )
    vectors = link_matrix.read_day_vectors(spark, warehouse, days)
    assert len(vectors.inputFiles()) >= 2 * LINKS * POLLS / MAX_ROWS_PER_TASK
    assert [row.filled_slots for row in vectors.collect()] == [POLLS] * 2 * LINKS


def test_five_minute_series_are_cleaned_in_small_tasks(feeds, warehouse):
    series = jobs.store_link_series(*feeds, warehouse, "v2")
    assert series.count() == 2 * LINKS * POLLS
    assert max_partition_rows(series, F.input_file_name()) <= MAX_ROWS_PER_TASK


def test_series_use_small_tasks_with_hot_key(feeds, warehouse, hot_above):
    traffic, catalog = feeds
    hot_above(POLLS)
    skewed_traffic = traffic.unionByName(traffic.filter("devif = 0"))
    series = jobs.store_link_series(skewed_traffic, catalog, warehouse, "v3")
    assert series.count() == 2 * LINKS * POLLS
    assert max_partition_rows(series, F.input_file_name()) <= MAX_ROWS_PER_TASK


def test_pivot_uses_small_tasks_and_preserves_all_values(feeds):
    polls = link_series.select_timestamped_samples(feeds[0]).select(
        "devif", "slot", "input_bps"
    )
    slots = [row.slot for row in polls.select("slot").distinct().collect()]
    pivoted_df = timeseries.pivot_time(polls, ["devif"], "slot", "input_bps", slots)
    assert (
        max_partition_rows(pivoted_df, F.spark_partition_id()) * POLLS
        <= MAX_ROWS_PER_TASK
    )
    unpivoted_df = timeseries.unpivot_time(pivoted_df, "slot", "input_bps")
    assert sorted(unpivoted_df.collect()) == sorted(polls.collect())


def test_daily_utilization_is_aggregated_in_small_tasks(feeds):
    catalog = get_latest_catalog(feeds[1])
    daily_df = link_load.daily_utilization(
        link_series.series_v2(feeds[0], catalog), catalog
    )
    assert max_shuffle_partitions(daily_df) >= LINKS * POLLS / TASK_ROWS
    actual = daily_df.select("slots", "peak_utilization").collect()
    assert list(map(tuple, actual)) == [(POLLS, 0.1)] * 2 * LINKS


def test_top_contributors_are_labelled_in_small_tasks(feeds, monkeypatch):
    partition_sizes = []
    original_staged = link_load.staged

    def staged_spy(df: DataFrame) -> DataFrame:
        staged_df = original_staged(df)
        partition_sizes.append(max_partition_rows(staged_df, F.input_file_name()))
        return staged_df

    monkeypatch.setattr(link_load, "staged", staged_spy)
    catalog = get_latest_catalog(feeds[1])
    contributors = link_load.top_contributors(
        link_series.series_v2(feeds[0], catalog), catalog
    )
    assert max(partition_sizes) <= MAX_ROWS_PER_TASK
    assert [(row.mbps, row.bw_mbps) for row in contributors.collect()] == [
        (10, 300)
    ] * 200
