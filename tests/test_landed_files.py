"""Ingestion tests for counter files, latency archives and manually maintained reference files.

Compressed inputs are checked against the same files parsed in plain Python.
"""

import csv
import gzip
import io
import json
import re
import zipfile
import zlib
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.building import (
    LATENCY_HEADER,
    make_arrow_table,
    at,
    make_df,
    make_element_listing,
    make_zip,
)
from tests.comparing import assert_matches_sql, assert_same_rows, sorted_rows, run_sql
from towerline.cli import day_range
from towerline.jobs.counters import scan_counter_files
from towerline.jobs.latency import load_latency_archives
from towerline.jobs.listings import publish_element_listing
from towerline.operators.periods import filter_period
from towerline.plans.catalog import get_latest_catalog
from towerline.queries import (
    catalog,
    catalog_sql,
    counters,
    counters_sql,
    latency,
    latency_sql,
    stages,
)
from towerline.queries.sql_phrases import number
from towerline.sinks.targets import ParquetTarget
from towerline.sources import packed_csv
from towerline.sources.daily_files import POLLER_COLUMN_MAP, read_traffic_files
from towerline.sources.latency_archives import LATENCY_HEADER_MAP
from towerline.sources.spreadsheets import read_catalog_files, read_dictionary_file
from towerline.sources.tables import table_path

COUNTER_FILE = "HOST{}_pmresult_1526726664_15_202504071000_202504071015.csv.gz"
LANDED_AT = at("2025-04-08 06:00")


def read_counter_rows(folder: str, taken_only: bool = False) -> pa.Table:
    """Parse the landed gzip files into an Arrow table with the ``counter_rows`` schema."""
    sql = "SELECT file_name, landed_at, file_bytes FROM landed_files"
    if taken_only:
        sql += (
            f" JOIN ({counters_sql.COUNTER_FILE_INGEST}) USING (file_name, landed_at)"
        )
    rows = []
    for name, landed_at, data in sorted_rows(run_sql(sql, folder)):
        try:
            reader = csv.DictReader(
                io.StringIO(gzip.decompress(data).decode(), newline="")
            )
        except (EOFError, OSError, UnicodeDecodeError, zlib.error):
            continue
        counter_ids = [
            header for header in reader.fieldnames or () if re.search("[0-9]", header)
        ]
        if counter_ids and {"Result Time", "Object Name"} <= set(reader.fieldnames):
            rows += [
                {
                    "file_name": name,
                    "landed_at": landed_at,
                    "result_time": record["Result Time"] or None,
                    "object_name": record["Object Name"] or None,
                    "readings": [
                        {"counter_id": cid, "reading": record[cid]}
                        for cid in counter_ids
                    ],
                }
                for record in reader
            ]
    return make_arrow_table("counter_rows", rows)


def test_counter_file_scan(spark, awkward):
    sql = f"""
    SELECT file_name, landed_at, family, minutes, result_time, object_name, entry.counter_id,
        {number("entry.reading")} AS reading
    FROM (SELECT *, unnest(readings) AS entry FROM ({counters_sql.COUNTER_RECORDS}))
    """
    scan = counters.counter_file_scan(spark, awkward)
    assert_matches_sql(scan, sql, counter_rows=read_counter_rows(awkward))


def test_every_counter_file_reports_record_count_or_error(spark, awkward):
    files = stages.read_counter_files(spark, awkward)
    sql = f"SELECT file_name, landed_at, records FROM ({counters_sql.DELIVERIES})"
    non_empty_files = files.filter("records > 0").drop("problem")
    assert_matches_sql(non_empty_files, sql, counter_rows=read_counter_rows(awkward))
    assert files.count() == len(
        run_sql(counters_sql.counter_files("landed_files"), awkward)
    )


def test_15min_feed_uses_first_delivery_of_each_file(spark, awkward):
    records = read_counter_rows(awkward, taken_only=True)
    kpis = counters.counter_feed_daily(spark, awkward)
    assert_matches_sql(kpis, counters_sql.CELL_KPI_15MIN, counter_rows=records)


def test_hourly_feed_from_files(spark, awkward):
    kpis = counters.counter_feed_hourly(spark, awkward)
    records = read_counter_rows(awkward)
    assert_matches_sql(kpis, counters_sql.CELL_KPI_HOURLY, counter_rows=records)


def test_large_file_is_ingested_atomically(spark, warehouse):
    row_count = packed_csv.FIELDS_PER_BATCH
    lines = ["Result Time,Object Name,1", *(f"t,o,{n}" for n in range(row_count))]
    valid_gzip = gzip.compress("\n".join(lines).encode())
    # Deliberately invalid: the second file is truncated and the third lacks a required column.
    contents = [valid_gzip, valid_gzip[:-20], gzip.compress(b"Object Name,1\no,2")]
    files = [
        (COUNTER_FILE.format(n), LANDED_AT, data) for n, data in enumerate(contents)
    ]
    scan = scan_counter_files(make_df(spark, "landed_files", files), warehouse)
    assert_same_rows(
        scan.groupBy("file_name").count(), [(COUNTER_FILE.format(0), row_count)]
    )
    skipped = spark.read.parquet(warehouse.findings("skipped_counter_files")).orderBy(
        "file_name"
    )
    assert [row.reason[:13] for row in skipped.collect()] == [
        "damaged: Comp",
        "lacks columns",
    ]


def test_latency_archive_load(spark, awkward):
    sql = """
    SELECT file_name, arg_max(file_bytes, landed_at) FROM landed_files
    WHERE file_name LIKE 'twamp%.zip' GROUP BY ALL
    """
    expected = []
    for name, data in sorted_rows(run_sql(sql, awkward)):
        if not zipfile.is_zipfile(io.BytesIO(data)):
            continue
        archive = zipfile.ZipFile(io.BytesIO(data))
        if len(archive.namelist()) == 1:
            lines = archive.read(archive.namelist()[0]).decode().splitlines()[5:]
            records = [
                {
                    column: row.get(header) or None
                    for header, column in LATENCY_HEADER_MAP.items()
                }
                for row in csv.DictReader(lines)
            ]
            latency_rows = make_arrow_table("latency_rows", records)
            samples = run_sql(latency_sql.LATENCY_SAMPLES, latency_rows=latency_rows)
            expected += [(name, *sample) for sample in sorted_rows(samples)]
    assert_same_rows(latency.latency_archive_load(spark, awkward), expected)


def test_latency_load_is_idempotent_and_reports_irregular_exports(spark, warehouse):
    line = "2025-04-07,10:00,13_101_X,1,9,3,5.5,90,40000"
    export = make_zip("\n".join([*"12345", LATENCY_HEADER, line, line]))
    archives = {
        "twamp_v01_1_20250408050000.zip": export,
        "twamp_v01_1_20250408060000.zip": export[:-9],
        "twamp_v01_2_20250407050000.zip": export,
    }
    files = make_df(
        spark,
        "landed_files",
        [(name, LANDED_AT, data) for name, data in archives.items()],
    )
    target = ParquetTarget(warehouse.table("latency"))
    for _ in range(2):
        assert (
            load_latency_archives(
                files, target, warehouse, day_range("2025-04-08")
            ).count()
            == 2
        )
    irregular = spark.read.parquet(warehouse.findings("irregular_exports"))
    assert_same_rows(irregular.select("task", "archives"), [("1", 2), ("2", 0)])
    assert spark.read.parquet(warehouse.findings("unreadable_archives")).count() == 1


def test_listings_overwrite_only_their_partition_and_log_rejects(
    spark, warehouse, caplog
):
    def publish(downloads):
        files = make_df(
            spark,
            "landed_files",
            [(n, LANDED_AT, data) for n, data in downloads.items()],
        )
        publish_element_listing(files, warehouse)

    publish(
        {
            f"elements_1_2025040{day}.txt": make_element_listing(f"old{day};p;d;g;;")
            for day in (7, 8)
        }
    )
    publish(
        {
            "elements_1_20250408.txt": make_element_listing("new;p;d;g;;"),
            "elements_2_20250408.txt": b"<p>",
        }
    )
    stored = spark.read.csv(warehouse.extract("element_listing"), sep=";", header=True)
    assert_same_rows(stored.select("equipo"), [("old7",), ("new",)])
    rejected = spark.read.parquet(warehouse.findings("rejected_listings")).first()
    assert (rejected.file_name, rejected.reason) == (
        "elements_2_20250408.txt",
        "too_short",
    )
    assert "1 element listings were rejected" in caplog.text


def test_catalog_files_are_read_by_header_and_versions_sort_numerically(
    spark, tmp_path
):
    (tmp_path / "network_headers_v9.csv").write_text("Extremo A;Devif\nold;1\n")
    (tmp_path / "network_headers_v10.csv").write_text(
        "Devif;Capacidad;Extremo A\n2.0;1e3; New \n"
    )
    (tmp_path / "network_headers_v99.csv.bak").write_text("not a catalog")
    links = get_latest_catalog(read_catalog_files(spark, str(tmp_path)))
    assert_same_rows(
        links.select("devif", "extremo_a", "capacidad"), [(2, "new", 1000.0)]
    )
    (tmp_path / "network_headers_v11.csv").write_text("Devif,Extremo A\n3,comma\n")
    with pytest.raises(ValueError, match="network_headers_v11.csv"):
        read_catalog_files(spark, str(tmp_path))


def test_daily_poller_files_are_pruned_by_date_in_file_name(spark, small, tmp_path):
    feed = pq.read_table(table_path(small, "link_traffic"))
    expected = feed.filter(pc.equal(feed["file_date"], date(2025, 4, 1)))
    raw_names = {column: raw for raw, column in POLLER_COLUMN_MAP.items()} | {
        "ifalias": "ifAlias"
    }
    raw_table = expected.drop_columns("file_date").rename_columns(raw_names)
    pq.write_table(raw_table, tmp_path / "20250401_traffic.parquet")
    # Deliberately corrupt, so the test fails if this day's file is not pruned.
    (tmp_path / "20250402_traffic.parquet").write_text("damaged")
    traffic = read_traffic_files(spark, f"{tmp_path}/*_traffic.parquet")
    actual = filter_period(traffic, "file_date", day_range("2025-04-01"))
    assert_matches_sql(actual, "FROM expected", expected=expected)


def test_read_dictionary_file(spark, tmp_path):
    (tmp_path / "counters.csv").write_text(
        "Counter;Id;table_id\nL.Bits;11;1\nPlanned;;2\n"
    )
    dictionary = read_dictionary_file(spark, str(tmp_path / "counters.csv"))
    assert_same_rows(dictionary, [("1", "11", "L.Bits"), ("2", None, "Planned")])


def test_keyed_catalog_json_contains_all_other_columns(spark, awkward):
    keyed = catalog.keyed_link_catalog(spark, awkward)
    assert_matches_sql(keyed.drop("row_json"), catalog_sql.CATALOG_MATCH_KEYS, awkward)
    for row in keyed.toArrow().to_pylist():
        assert json.loads(row.pop("row_json")) == row
