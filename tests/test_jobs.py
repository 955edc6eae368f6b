"""Tests for batch job orchestration: date ranges, reruns, input validation and side outputs."""

import csv
import gzip
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_same_rows, sorted_rows
from towerline.cli import day_range, hour_range
from towerline.errors import MissingInputError
from towerline.jobs import (
    access,
    bandwidth,
    counters,
    database,
    inventory,
    link_matrix,
    sessions,
)
from towerline.jobs.catalog import publish_keyed_catalog
from towerline.jobs.extraction import extract_counter_hours
from towerline.jobs.interfaces import (
    InterfaceHistory,
    load_link_samples,
    publish_interface_changes,
)
from towerline.queries import access_sql, counters_sql, database_sql, interfaces_sql
from towerline.sinks.partitioned import write_parquet
from towerline.sinks.targets import ParquetTarget
from towerline.sources.tables import read_table


def filter_sql_by_day(sql: str, day: str, column: str = "file_date") -> str:
    return f"SELECT * FROM ({sql}) WHERE {column} = DATE '{day}'"


def read_csv_rows(folder: str) -> list[dict]:
    files = sorted(Path(folder).rglob("*.csv"))
    lines_per_file = (file.read_text().splitlines() for file in files)
    return [
        row for lines in lines_per_file for row in csv.DictReader(lines, delimiter=";")
    ]


def test_rerun_overwrites_requested_partitions_even_when_empty(spark, tmp_path):
    first, second, third = day_range("2025-01-01..2025-01-03")
    rows = [(first, "old"), (second, "old"), (third, "old")]
    write_parquet(make_df(spark, "day date, v string", rows), str(tmp_path), "day")
    rerun = make_df(spark, "day date, v string", [(second, "new")])
    assert_same_rows(
        write_parquet(rerun, str(tmp_path), "day", [second, third]), [(second, "new")]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), [("old", first), ("new", second)]
    )


@pytest.fixture
def two_links(spark):
    """Return traffic and catalog DataFrames for two active links and one idle link.

    The active links carry 10, 50 and 40, 20 Mbit/s on both days around a year boundary.
    """
    samples = [
        {
            "devif": devif,
            "file_date": day,
            "sample_time": f"{day} {time}",
            "input_bps": mbps * 1e6,
        }
        for day in day_range("2024-12-31..2025-01-01")
        for devif, rates in {1: (10, 50, 99), 2: (40, 20, 99), 3: (4, 6, 99)}.items()
        for time, mbps in zip(("10:00:00", "10:05:00", "25:00:00"), rates, strict=True)
    ]
    base_link = {
        "file_name": "network_headers_v1.csv",
        "instancia_0": "CORE",
        "capacidad": 100.0,
    }
    links = [
        base_link | {"devif": devif, "extremo_a": f"r{devif}"} for devif in (1, 2, 3)
    ]
    traffic = make_df(spark, "link_traffic", samples).withColumn("ifadmin", F.lit(1))
    return traffic, make_df(spark, "link_catalog", links)


def test_daily_and_weekly_bandwidth(spark, warehouse, two_links):
    daily = bandwidth.report_daily_bandwidth(
        *two_links, warehouse, "v3", day_range("2024-12-31")
    )
    columns = ["fecha", "capacidad", "bw_mbps"]
    assert_same_rows(
        daily.filter("total = 7").select(*columns), [(date(2024, 12, 31), 200.0, 70.0)]
    )
    assert_same_rows(
        daily.filter("direccion IS NULL").select("total", "extremo_a"), [(0, "r3")]
    )
    assert spark.read.parquet(warehouse.quarantine("untimed_samples_v3")).count() == 3

    extract = read_csv_rows(warehouse.extract("bandwidth_daily_v3"))
    headers = [bandwidth.EXTRACT_HEADERS[name] for name in bandwidth.EXTRACT_ORDER[:-1]]
    sort_keys = [
        ([row[header] or "~" for header in headers], int(row["Total"]))
        for row in extract
    ]
    assert len(extract) == daily.count() and sort_keys == sorted(sort_keys)

    bandwidth.store_labelled_series(
        *two_links, warehouse, "v3", day_range("2025-01-01")
    )
    weekly = bandwidth.report_weekly_bandwidth(
        spark, warehouse, day_range("2025-01-02")
    )
    expected = [(date(2024, 12, 30), date(2024, 12, 31), 400.0, 70.0)]
    assert_same_rows(
        weekly.filter("total = 7").select("week_start", *columns), expected
    )


def test_missing_inputs_fail_before_anything_is_written(spark, warehouse, two_links):
    traffic, catalog = two_links
    with pytest.raises(MissingInputError, match="2025-01-02"):
        days = day_range("2025-01-01..2025-01-02")
        bandwidth.report_daily_bandwidth(traffic, catalog, warehouse, days=days)
    unversioned_catalog = catalog.withColumn(
        "file_name", F.lit("network_headers_v1.csv.bak")
    )
    with pytest.raises(MissingInputError, match="catalog"):
        bandwidth.report_daily_bandwidth(traffic, unversioned_catalog, warehouse)
    with pytest.raises(MissingInputError, match="catalog"):
        publish_keyed_catalog(unversioned_catalog, warehouse)
    with pytest.raises(MissingInputError, match="series"):
        bandwidth.report_weekly_bandwidth(spark, warehouse)
    assert not Path(warehouse.root).exists()


def test_series_round_trips_through_matrices_with_different_schemas(
    spark, warehouse, two_links
):
    series = bandwidth.store_link_series(*two_links, warehouse)
    days = link_matrix.export_matrices(series, warehouse)
    matrix = spark.read.parquet(
        f"{warehouse.table('link_matrix')}/file_date=2025-01-01"
    )
    assert matrix.columns == [
        "devif",
        "direccion",
        "2025-01-01 10:00:00",
        "2025-01-01 10:05:00",
    ]
    assert_same_rows(link_matrix.read_series(spark, warehouse, days), series)


def test_load_appends_samples_in_batches_and_quarantines_invalid_rows(
    spark, warehouse, two_links
):
    traffic = (
        two_links[0]
        .fillna({"ifoper": 1, "ifalias": "#ISP", "output_bps": 0})
        .coalesce(1)
    )
    target = ParquetTarget(warehouse.table("samples"), batch_rows=4)
    assert (
        load_link_samples(traffic, target, warehouse, day_range("2024-12-31")).count()
        == 6
    )
    (file,) = Path(target.path).glob("*.parquet")
    assert pq.read_metadata(file).num_row_groups == 2
    assert (
        load_link_samples(traffic, target, warehouse, day_range("2025-01-01")).count()
        == 12
    )
    reasons = spark.read.parquet(warehouse.quarantine("link_samples")).select("reason")
    assert_same_rows(reasons, [("invalid_time",)] * 6)


def test_single_day_interface_changes_look_back_across_snapshot_gap(
    spark, medium, warehouse
):
    feeds = (
        read_table(spark, medium, name)
        for name in ("interface_snapshots", "link_traffic")
    )
    changes = publish_interface_changes(*feeds, warehouse, day_range("2025-04-04"))
    sql = filter_sql_by_day(
        interfaces_sql.INTERFACE_CHANGES, "2025-04-04", "change_date"
    )
    assert_matches_sql(changes, sql, medium)


def test_incremental_history_merge_matches_full_merge(spark, awkward, warehouse):
    snapshots = read_table(spark, awkward, "interface_snapshots")
    history = InterfaceHistory(spark, warehouse)
    for cutoff in (
        "2025-04-01",
        "2025-04-02",
        "2025-04-02",
        "2025-12-31",
        "2025-04-01",
    ):
        history.merge(snapshots.filter(F.col("snapshot_date") <= cutoff))
    assert_matches_sql(history.read(), interfaces_sql.INTERFACE_HISTORY_MERGE, awkward)
    with pytest.raises(ValueError, match="2025-04-03"):
        history.merge(snapshots.withColumn("snapshot_date", F.lit(date(2025, 4, 3))))


def test_ledger_state_persists_between_runs(spark, awkward, warehouse):
    records = read_table(spark, awkward, "counter_rows")
    is_early = "landed_at < TIMESTAMP_NTZ '2025-04-06 12:00:00'"
    runs = [
        counters.deduplicate_deliveries(records.filter(p), warehouse)
        for p in (is_early, f"NOT {is_early}")
    ]
    assert_matches_sql(runs[0].union(runs[1]), counters_sql.FILE_LEDGER_REPLAY, awkward)


def test_single_day_report_from_counters_matches_backfill(spark, medium, warehouse):
    names = ("counter_rows", "db_counters", "network_objects")
    feeds = [read_table(spark, medium, name) for name in names]
    report = access.report_from_counters(
        *feeds, warehouse, day_range("2025-04-04..2025-04-05")
    )
    assert_matches_sql(
        report,
        filter_sql_by_day(access_sql.ACCESS_REPORT_FROM_COUNTERS, "2025-04-05"),
        medium,
    )

    gaps = spark.read.parquet(warehouse.findings("access_report_hourly_gaps"))
    assert_same_rows(gaps, [("file", date(2025, 4, 4))])
    extract = read_csv_rows(warehouse.extract("access_report_hourly"))
    assert len(extract) == report.filter("total > 9").count()
    assert {row["TOTAL"] for row in extract} == {"10", "11", "12", "13", "14"}
    quarantined = spark.read.parquet(warehouse.quarantine("cell_kpi_hourly"))
    assert ("unresolved_name",) in sorted_rows(quarantined.select("reason"))


def test_object_inventory_from_two_db_instances(spark, medium, warehouse):
    objects = read_table(spark, medium, "network_objects")
    instances = [objects.filter(F.col("db_instance") == number) for number in (1, 2)]
    with pytest.raises(MissingInputError, match="source 2"):
        inventory.publish_object_inventory([instances[0], objects.limit(0)], warehouse)
    with pytest.raises(MissingInputError, match="source 1"):
        inventory.publish_object_inventory(
            instances, warehouse, day_range("2025-04-02")
        )

    stored = inventory.publish_object_inventory(
        instances, warehouse, day_range("2025-04-03")
    )
    for row in stored.toArrow().to_pylist():
        components = dict(pair.split("=") for pair in row["components"].split("/"))
        assert components.items() <= row.items() and row["inventory_date"] == date(
            2025, 4, 4
        )
    (extract,) = Path(warehouse.extract("network_objects")).rglob("*.csv.gz")
    assert gzip.decompress(extract.read_bytes()).startswith(
        b"co_gid;db_instance;co_dn;co_name\n"
    )
    assert (
        spark.read.parquet(warehouse.findings("unplaced_objects")).first().without_site
        > 0
    )


def test_open_hour_is_not_extracted_until_next_hour_has_data(spark, warehouse):
    def run_extraction(*times):
        rows = [
            {
                "source_table": "A",
                "db_instance": 1,
                "period_start_time": f"2025-04-05 {time}:00",
            }
            for time in times
        ]
        hours = hour_range("2025-04-05T09..2025-04-05T11")
        source = make_df(spark, "db_counters", rows)
        status = extract_counter_hours([source], warehouse, hours, ["A", "B"])
        pending = spark.read.parquet(warehouse.findings("pending_hours"))
        return (
            sorted_rows(status.select(F.hour("hour_start"), "extracted_rows")),
            sorted_rows(
                pending.select(
                    "source_table", *map(F.hour, pending.columns[1:3]), "state"
                )
            ),
        )

    extracted, pending = run_extraction("08:00", "10:00", "10:30", "11:00")
    assert extracted == [(10, 2), (11, 0)]
    assert set(pending) == {
        ("A", 9, 9, "empty"),
        ("A", 11, 11, "open"),
        ("B", 9, 11, "empty"),
    }
    extracted, pending = run_extraction("10:00", "10:30", "11:00", "12:59")
    assert extracted == [(10, 2), (11, 1)]
    assert set(pending) == {("A", 9, 9, "empty"), ("B", 9, 11, "empty")}


def test_last_hour_of_day_is_closed_by_next_day_data(spark, medium):
    db_counters = read_table(spark, medium, "db_counters")
    merged = database.merge_closed_hours(db_counters, day_range("2025-04-04"))
    sql = filter_sql_by_day(
        database_sql.DB_COUNTER_MERGE, "2025-04-04", "CAST(period_start_time AS DATE)"
    )
    assert_matches_sql(merged, sql, medium)


def test_rejected_session_records_are_quarantined_with_all_columns(
    spark, small, warehouse
):
    records = read_table(spark, small, "session_records")
    rejected = (
        sessions.validate_messages(records, warehouse)
        .filter("NOT accepted")
        .drop("accepted")
    )
    quarantined = spark.read.parquet(warehouse.quarantine("session_records"))
    assert set(records.columns) < set(quarantined.columns)
    assert_same_rows(quarantined.select(*rejected.columns), rejected)
