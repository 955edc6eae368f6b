"""Tests for the physical plan properties required to run at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from tests.building import explain_plan
from towerline import scratch
from towerline.cli import discover_queries, day_range
from towerline.jobs.bandwidth import store_labelled_series
from towerline.operators.periods import filter_period
from towerline.plans import bandwidth, counters
from towerline.plans.catalog import get_latest_catalog
from towerline.plans.link_series import series_v2
from towerline.plans.sessions import deduplicate_segments
from towerline.sources.latency_archives import read_zipped_csv, with_archive_fields
from towerline.sources.tables import read_table


@pytest.fixture
def no_automatic_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_shuffled_columns(df: DataFrame) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", explain_plan(df))


@pytest.mark.parametrize(
    "name",
    [
        "cell_kpi_upsample",
        "cell_name_resolution",
        "cell_peak_concurrency",
        "cell_transitions",
        "latency_load_correlation",
        "link_percentile_95",
        "session_cell_rows",
        "sleeping_cells",
        "top_loaded_cells",
        "traffic_snapshot_asof",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, small, name):
    plan = explain_plan(discover_queries()[name](spark, small))
    assert not re.findall("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_link_cleaning_prunes_scan_and_shuffles_samples_once(spark, small):
    traffic = read_table(spark, small, "link_traffic")
    one_day = filter_period(traffic, "file_date", day_range("2025-04-05"))
    plan = explain_plan(
        series_v2(one_day, get_latest_catalog(read_table(spark, small, "link_catalog")))
    )
    assert "GreaterThanOrEqual(file_date,2025-04-05)" in plan and "ifalias" not in plan
    assert plan.count("hashpartitioning") == 1
    assert plan.count("RLIKE(sample_time") == 1


def test_link_windows_are_partitioned_by_link_and_day_without_broadcast(
    spark, small, no_broadcasts, no_automatic_broadcasts
):
    links = get_latest_catalog(read_table(spark, small, "link_catalog"))
    series = series_v2(read_table(spark, small, "link_traffic"), links)
    plan = series._jdf.queryExecution().executedPlan().toString()
    window_exchange = re.search(
        r"Exchange hashpartitioning\((.*?)\)", plan.rpartition("Window")[2]
    )
    assert re.findall("[a-z_]+", window_exchange[1]) == ["devif", "file_date"]


def test_subtotals_scan_and_shuffle_series_once_without_labels(spark, small, warehouse):
    feeds = (
        read_table(spark, small, name) for name in ("link_traffic", "link_catalog")
    )
    labelled = store_labelled_series(*feeds, warehouse, "v3", day_range("2025-04-05"))
    assert labelled.filter(
        "size(mbps) > 1 OR exists(mbps, place -> place IS NULL)"
    ).isEmpty()
    levels = list(dict.fromkeys(bandwidth.SUBTOTAL_LEVELS.values()))
    totals = bandwidth.aggregate_hierarchy(
        labelled, labelled, "file_date", levels, width=1
    )
    assert explain_plan(totals).count(
        "Location:"
    ) == 1 and "Expand" not in explain_plan(totals)
    assert ["instancia" in columns for columns in get_shuffled_columns(totals)] == [
        False
    ] * 2


def test_counter_date_filter_is_pushed_down_to_scan(spark, small, tmp_path):
    records = read_table(spark, small, "counter_rows")
    day = day_range("2025-04-05")
    plan = explain_plan(counters.select_feed_records(records, 15, day))
    assert "StringContains(file_name,_15_20250405)" in plan
    records.write.parquet(f"{tmp_path}/counter_rows.parquet/file_date=2025-04-05")
    partitioned = counters.select_feed_records(
        read_table(spark, str(tmp_path), "counter_rows"), 15, day
    )
    assert re.search(
        r"PartitionFilters: .*file_date#\d+ >= 2025-04-05", explain_plan(partitioned)
    )


def test_delivery_deduplication_does_not_shuffle_file_bytes(spark, small):
    chunks = read_zipped_csv(
        with_archive_fields(read_table(spark, small, "landed_files"))
    )
    assert not any("file_bytes" in columns for columns in get_shuffled_columns(chunks))


def test_duplicate_segments_are_dropped_before_shuffle(spark, small):
    segments = deduplicate_segments(read_table(spark, small, "session_records")).select(
        "longitude"
    )
    plan = explain_plan(segments)
    assert "row_number(), 1, Partial" in plan
    assert "nr_erab" not in plan and "nr_cell_label" not in plan


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 10_000)
    plans = [
        scratch.as_lookup(spark.range(row_count))
        ._jdf.queryExecution()
        .logical()
        .toString()
        for row_count in (10, 1000)
    ]
    assert ["broadcast" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize(
    ("length", "fits"), [("null", True), (1000, True), (2000, False)]
)
def test_broadcast_size_estimate_uses_uncompressed_array_size(
    spark, monkeypatch, length, fits
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 10_000)
    df = spark.range(1).selectExpr(f"array_repeat(id, {length}) AS zeros")
    assert scratch.checkpoint_and_check_broadcastable(df)[1] == fits


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
