"""Check that single-day runs and reruns match a backfill and clean up their temporary data."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import LATENCY_HEADER, at, make_df, explain_plan, make_zip
from tests.comparing import assert_same_rows, sorted_rows
from towerline import filesystem, scratch
from towerline.cli import day_range, hour_range
from towerline.errors import MissingInputError
from towerline.jobs import bandwidth, database, inventory, latency, link_matrix
from towerline.jobs.extraction import extract_counter_hours
from towerline.jobs.link_analyses import analyse_stored_series
from towerline.plans import inventory as inventory_plan
from towerline.sinks.targets import MAX_LOOKUP_DAYS, ParquetTarget, find_missing_rows
from towerline.sources.deliveries import deduplicate_deliveries
from towerline.sources.jdbc import build_hour_predicates
from towerline.sources.latency_archives import (
    count_exports_per_day,
    create_tasks_df,
    with_archive_fields,
)

CATALOG = [
    {
        "file_name": "network_headers_v1.csv",
        "devif": 1,
        "extremo_a": "r",
        "capacidad": 80.0,
    }
]


def make_traffic_df(spark, **mbps_by_day: float):
    rows = [
        {
            "devif": 1,
            "file_date": day,
            "sample_time": f"{day} 10:00:00",
            "input_bps": mbps * 1e6,
        }
        for name, mbps in mbps_by_day.items()
        for day in [date(2025, 4, int(name.removeprefix("april_")))]
    ]
    return make_df(spark, "link_traffic", rows)


def make_archive(
    task: int, day: int, *rtts: int, hour: int = 5, landed: str = "2025-04-20"
) -> tuple:
    lines = [f"2025-04-07,10:00,13_101_X,1,99,1,{rtt},90,90" for rtt in rtts]
    data = (
        make_zip("\n".join([*"12345", LATENCY_HEADER, *lines])) if rtts else b"cut off"
    )
    return f"twamp_v01_{task}_202504{day:02}{hour:02}0000.zip", at(landed), data


def list_temp_tables(spark) -> set[str]:
    names = filesystem.list_names(spark, scratch.get_scratch_root(spark))
    return {name for name in names if name.startswith("towerline")}


def test_staging_scope_deletes_only_its_own_temp_tables(spark):
    unscoped_df = scratch.staged(spark.range(1))
    tables_before = list_temp_tables(spark)
    with scratch.staging_scope():
        with scratch.staging_scope() as inner_scope:
            retained_df = inner_scope.keep(scratch.staged(spark.range(2)))
            scratch.run_concurrently(spark, lambda: scratch.staged(spark.range(3)))
        assert (
            retained_df.count() == 2
            and len(list_temp_tables(spark) - tables_before) == 1
        )
    assert list_temp_tables(spark) == tables_before and unscoped_df.count() == 1


def test_inventory_adds_column_per_dn_key_and_cleans_up_temp_tables(
    spark, warehouse, monkeypatch
):
    station = {"snapshot_date": date(2025, 4, 5), "co_name": "13_101"}
    rows = [station | {"co_dn": f"NET-1/MRBTS-1/K{n}-{n}"} for n in range(1100)]
    objects = make_df(spark, "network_objects", rows)
    tables_before = list_temp_tables(spark)
    stored = inventory.publish_object_inventory([objects], warehouse)
    assert len(stored.columns) - len(inventory_plan.INVENTORY_COLUMNS) == 1101
    assert sorted_rows(stored.select("K1099").dropna()) == [("1099",)]
    assert list_temp_tables(spark) == tables_before
    monkeypatch.setattr(inventory_plan, "MAX_TABLE_WIDTH", 1000)
    with pytest.raises(ValueError, match="more than 1000 keys"):
        inventory.publish_object_inventory([objects], warehouse)


def test_single_day_run_includes_table_populated_on_another_day(spark, warehouse):
    rows = [
        {
            "source_table": table,
            "db_instance": 1,
            "lncel_id": cell,
            "period_start_time": time,
        }
        for table, cell in (("A", 1), ("NEVER", 2))
        for time in (
            f"2025-04-0{day} {hour}:00:00" for day in (3, 5) for hour in (10, 11)
        )
    ]
    rows[0]["rrc_connected_ue_max"] = 7.0
    counters = make_df(spark, "db_counters", rows)
    day = day_range("2025-04-05")
    recent = make_df(spark, "db_counters", rows[1:])
    expected = [(1, at("2025-04-05 10:00"))]
    extract_counter_hours([counters], warehouse)
    for merged in (
        database.merge_closed_hours(counters, day),
        database.merge_extracts(spark, warehouse, day),
        # The warehouse has recorded the table as populated, so its history is no longer needed.
        database.merge_closed_hours(recent, day, warehouse=warehouse),
    ):
        assert_same_rows(merged.select("co_gid", "period_start_time"), expected)


def test_extracted_hour_stays_closed_when_next_hour_is_deleted_from_source(
    spark, warehouse
):
    rows = [
        {
            "source_table": "A",
            "db_instance": 1,
            "period_start_time": f"2025-04-05 {hour}:00:00",
        }
        for hour in (10, 11)
    ]
    for source_rows in (rows, rows[:1]):
        sources = [make_df(spark, "db_counters", source_rows)]
        status = extract_counter_hours(sources, warehouse, hour_range("2025-04-05T10"))
        assert_same_rows(
            status.select("source_rows", "closed", "extracted_rows"), [(1, True, 1)]
        )
    assert spark.read.parquet(warehouse.findings("pending_hours")).isEmpty()


def test_jdbc_predicates_cover_each_hour_once():
    bounds = ["2025-04-05 23:00:00", "2025-04-06 00:00:00", "2025-04-06 01:00:00"]
    assert build_hour_predicates(hour_range("2025-04-05T23..2025-04-06T00")) == [
        f"period_start_time >= {{ts '{start}'}} AND period_start_time < {{ts '{end}'}}"
        for start, end in (bounds[:2], bounds[1:])
    ]


@pytest.mark.parametrize("days", [None, day_range("2025-04-05")])
def test_rerun_with_empty_input_clears_matrix(spark, warehouse, days):
    schema = "file_date date, devif bigint, direccion string, slot timestamp_ntz, mbps double"
    series = make_df(
        spark, schema, [(date(2025, 4, 5), 1, "IN", at("2025-04-05 10:00"), 9.0)]
    )
    for df in (series, series.limit(0)):
        assert link_matrix.export_matrices(df, warehouse, days) == [date(2025, 4, 5)]
        assert_same_rows(
            link_matrix.read_series(spark, warehouse, [date(2025, 4, 5)]), df
        )


def test_analysis_reads_only_requested_partitions(spark, warehouse):
    catalog = make_df(spark, "link_catalog", CATALOG)
    name = "link_utilization_daily"
    bandwidth.store_link_series(
        make_traffic_df(spark, april_4=10, april_5=20), catalog, warehouse
    )
    # Corrupt the other day's partition so that reading it would fail the test.
    for file in Path(warehouse.table("link_series_v2")).glob("*-04/*.parquet"):
        file.write_text("unreadable")
    result = analyse_stored_series(name, catalog, warehouse, day_range("2025-04-05"))
    assert_same_rows(
        result.select("file_date", "peak_utilization"), [(date(2025, 4, 5), 0.25)]
    )
    with pytest.raises(MissingInputError):
        analyse_stored_series(name, catalog, warehouse, day_range("2025-04-06"))


def test_deduplication_keeps_one_delivery_when_timestamps_tie(spark):
    early, late = at("2025-04-07"), at("2025-04-08")
    rows = [
        ("a", early, b"1"),
        ("a", late, b"2"),
        ("a", late, b"2"),
        ("b", early, b"3"),
    ]
    deliveries = make_df(spark, "landed_files", rows)
    assert_same_rows(deduplicate_deliveries(deliveries, F.min), [rows[0], rows[3]])
    assert_same_rows(deduplicate_deliveries(deliveries, F.max), [rows[1], rows[3]])


def test_loading_corrected_archive_reports_superseded_samples(spark, warehouse):
    target = ParquetTarget(warehouse.table("latency"))
    deliveries = [
        make_archive(1, 8, 5, 6),
        make_archive(1, 8, 5, 7, landed="2025-04-21"),
    ]
    for landed in (deliveries[:1], deliveries):
        files = make_df(spark, "landed_files", landed)
        loaded = latency.load_latency_archives(
            files, target, warehouse, day_range("2025-04-08")
        )
    assert_same_rows(loaded.select("mean_rtt"), [(5,), (6,), (7,)])
    superseded = spark.read.parquet(warehouse.findings("superseded_samples"))
    assert_same_rows(superseded.select("mean_rtt"), [(6,)])


def test_export_count_is_zero_for_days_and_tasks_without_archives(spark):
    archives = with_archive_fields(
        make_df(spark, "landed_files", [make_archive(1, 7), make_archive(1, 9)])
    )
    expected = [("1", "20250407", 1), ("1", "20250408", 0), ("1", "20250409", 1)]
    expected += [("2", f"2025040{day}", 0) for day in (7, 8, 9)]
    assert_same_rows(count_exports_per_day(archives, expected_tasks=["2"]), expected)
    outage_counts = count_exports_per_day(
        archives.limit(0), day_range("2025-04-08"), ["2"]
    )
    assert_same_rows(outage_counts, [("2", "20250408", 0)])


def test_export_alarms_group_consecutive_days_with_same_problem(spark, warehouse):
    valid = make_archive(1, 3, 5)
    duplicates = [make_archive(1, 4, 5), make_archive(1, 4, hour=6)]
    redelivered = [make_archive(1, 7), make_archive(1, 7, 5, landed="2025-04-21")]
    rows = [
        valid,
        *duplicates,
        make_archive(1, 5),
        make_archive(1, 6),
        *redelivered,
        make_archive(9, 5),
        make_archive(1, 30),
    ]
    files = make_df(spark, "landed_files", rows)
    tasks = create_tasks_df(spark, ["1", "2"])
    days = day_range("2025-04-01..2025-04-08")
    alarms = latency.monitor_exports(files, tasks, warehouse, days)
    assert_same_rows(
        alarms.select("task", F.day("first_day"), F.day("last_day"), "days", "problem"),
        [
            ("1", 1, 2, 2, "missing"),
            ("1", 4, 4, 1, "several"),
            ("1", 5, 6, 2, "unreadable"),
            ("1", 8, 8, 1, "missing"),
            ("2", 1, 8, 8, "missing"),
        ],
    )
    with pytest.raises(MissingInputError):
        latency.monitor_exports(
            files.limit(0), tasks, warehouse, days, fail_on_alarm=True
        )


def test_existing_key_lookup_pushes_down_filters_and_handles_many_distinct_dates(
    spark, warehouse
):
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(MAX_LOOKUP_DAYS + 2)]
    source_df = make_df(spark, "id bigint, day date", enumerate(days))
    target = ParquetTarget(warehouse.table("rows"))
    target.append(source_df.filter("id != 7"))
    assert_same_rows(
        find_missing_rows(source_df, target, ["id"], "day", near="id"), [(7, days[7])]
    )

    lookups = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "towerline.sinks.targets.as_lookup", lambda df: lookups.append(df) or df
        )
        missing_df = find_missing_rows(
            source_df.filter("id IN (7, 8)"), target, ["id"], "day", near="id"
        )
    assert_same_rows(missing_df, [(7, days[7])])
    assert "GreaterThanOrEqual(id,8)" in explain_plan(lookups[0])
