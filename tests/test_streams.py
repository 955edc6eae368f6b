"""Streaming results match batch results regardless of batching, arrival order and restarts."""

import random
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from google.protobuf import descriptor_pb2
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.building import (
    make_arrow_table,
    at,
    read_decoded_messages,
    make_df,
    count_shuffled_rows,
    wire_format,
)
from tests.comparing import assert_matches_sql, assert_same_rows, sorted_rows, run_sql
from tests.together import run_concurrently
from towerline.plans.catalog import get_latest_catalog
from towerline.queries import counters_sql, latency_sql, links_sql, sessions_sql
from towerline.queries.sessions import session_feed_append, session_feed_upsert
from towerline.schemas import TABLE_SCHEMAS
from towerline.sinks.targets import ColumnLimits, ParquetTarget
from towerline.sinks.warehouse import Warehouse
from towerline.sources.latency_archives import LATENCY_HEADER_MAP
from towerline.sources.session_decoding import RecordSchema, decode_sessions
from towerline.sources.session_messages import FolderEndpoint, KafkaEndpoint
from towerline.sources.tables import read_table, stream_table, table_path
from towerline.streaming import counters, latency, links, sessions
from towerline.streaming.running import StreamTable, split_batch
from towerline.streaming.session_feed import run_audited_session_feed, run_session_feed

ENVELOPE_COLUMNS = ("broker_id", "msg_offset", "received_at")


def sample(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(table_path(data_dir, name))


def split_in_half(table: pa.Table, sort_columns: Sequence[str] = ()) -> list[pa.Table]:
    """Split a table in half after sorting by ``sort_columns``, or shuffling if none are given."""
    if sort_columns:
        table = table.sort_by([(name, "ascending") for name in sort_columns])
    else:
        table = table.take(random.Random(4).sample(range(len(table)), len(table)))
    return [table[: len(table) // 2], table[len(table) // 2 :]]


def encode_messages(records: pa.Table) -> pa.Table:
    payloads = [
        wire_format(row)
        for row in records.drop_columns(list(ENVELOPE_COLUMNS)).to_pylist()
    ]
    return records.select(ENVELOPE_COLUMNS).append_column(
        "payload", pa.array(payloads, pa.binary())
    )


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


def add_file(inbox: str, name: str, rows: pa.Table) -> None:
    table_dir = Path(table_path(inbox, name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@pytest.fixture
def deliver(inbox) -> Callable[[str, pa.Table], None]:
    return partial(add_file, inbox)


def delete_last_commit(warehouse) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing and committing."""
    (commits_dir,) = Path(warehouse.checkpoint("")).glob("*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_after_each_part(spark, inbox, warehouse, name, parts, job) -> DataFrame:
    """Run a streaming job after each part arrives, then once more to replay the last batch."""
    for part in parts:
        add_file(inbox, name, part)
        job(stream_table(spark, inbox, name), warehouse)
    delete_last_commit(warehouse)
    return job(stream_table(spark, inbox, name), warehouse)


@pytest.fixture
def run_in_parts(spark, inbox, warehouse) -> Callable[..., DataFrame]:
    return partial(run_after_each_part, spark, inbox, warehouse)


STREAMING_TABLES = {
    "cell_kpis": (
        "counter_rows",
        counters.maintain_cell_kpis,
        counters_sql.STREAM_CELL_KPI_UPSERT,
    ),
    "link_peaks": (
        "link_traffic",
        links.maintain_link_peaks,
        links_sql.STREAM_LINK_PEAKS,
    ),
    "alerts": (
        "latency_rows",
        latency.maintain_alerts,
        latency_sql.STREAM_LATENCY_ALERTS,
    ),
    "cell_quarters": (
        "session_records",
        sessions.maintain_cell_quarters,
        sessions_sql.STREAM_CELL_WINDOWS,
    ),
    "sessions": (
        "session_records",
        sessions.maintain_sessions,
        sessions_sql.STREAM_SUBSCRIBER_SESSIONS,
    ),
}


@pytest.fixture(scope="module")
def shuffled_runs(request, spark, awkward, tmp_path_factory) -> dict[str, Future]:
    root = tmp_path_factory.mktemp("shuffled")

    def check(name: str) -> None:
        feed, job, sql = STREAMING_TABLES[name]
        locations = f"{root}/{name}/inbox", Warehouse(f"{root}/{name}")
        result = run_after_each_part(
            spark, *locations, feed, split_in_half(sample(awkward, feed)), job
        )
        assert_matches_sql(result, sql, awkward)

    return run_concurrently(request, check)


@pytest.mark.parametrize("name", STREAMING_TABLES)
def test_handles_out_of_order_data_and_batch_replay(shuffled_runs, name):
    shuffled_runs[name].result()


def test_tier_peaks_include_late_polls(spark, small, run_in_parts):
    catalog = get_latest_catalog(read_table(spark, small, "link_catalog"))
    peaks = run_in_parts(
        "link_traffic",
        split_in_half(sample(small, "link_traffic")),
        lambda polls, warehouse: links.maintain_tier_peaks(polls, catalog, warehouse),
    )
    assert_matches_sql(peaks, links_sql.STREAM_TIER_PEAK, small)


def test_link_state_persists_across_daily_files(awkward, run_in_parts):
    polls = sample(awkward, "link_traffic")
    weeks = pc.strftime(polls["file_date"], "%G%V")
    parts = [
        polls.filter(pc.equal(weeks, week))
        for week in sorted(weeks.unique().to_pylist())
    ]
    events = run_in_parts("link_traffic", parts, links.emit_status_changes)
    assert_matches_sql(events, links_sql.STREAM_LINK_STATUS_CHANGES, awkward)


def make_status_polls(day: str, *polls: tuple) -> pa.Table:
    """Build a synthetic daily file from (interface, time of day, status) tuples."""
    file_fields = {"file_date": at(day).date()}
    rows = [
        {
            **file_fields,
            "devif": devif,
            "sample_time": poll_time and f"{day} {poll_time}",
            "ifoper": status,
        }
        for devif, poll_time, status in polls
    ]
    return make_arrow_table("link_traffic", rows)


def test_status_changes_handle_stable_days_ties_and_invalid_polls(run_in_parts):
    first_day = make_status_polls(
        "2025-04-05",
        *[
            (1, "09:00:00", 1),
            (1, "00:00:07", 1),
            (1, "00:00:07", 1),
            (1, "10:00:00", None),
        ],
        *[
            (2, "01:00:00", 1),
            (2, "02:00:00", 1),
            (2, "02:00:00", 2),
            (2, "23:59:59", 1),
        ],
        *[
            (None, "01:00:00", 1),
            (None, "02:00:00", 2),
            (1, None, 2),
            (1, "25:00:00", 2),
        ],
    )
    second_day = make_status_polls(
        "2025-04-06", (1, "02:00:00", 7), (1, "00:00:00", 2), (2, "01:45:00", 2)
    )
    parts = [make_status_polls("2025-04-04"), first_day, second_day]
    assert sorted_rows(
        run_in_parts("link_traffic", parts, links.emit_status_changes)
    ) == sorted_rows(
        [
            (1, at("2025-04-06 00:00:00"), "DOWN", at("2025-04-05 00:00:07")),
            (2, at("2025-04-05 02:00:00"), "DOWN", at("2025-04-05 01:00:00")),
            (2, at("2025-04-05 23:59:59"), "UP", at("2025-04-05 02:00:00")),
            (2, at("2025-04-06 01:45:00"), "DOWN", at("2025-04-05 23:59:59")),
        ]
    )


def test_stable_link_polls_are_aggregated_before_shuffle(
    spark, inbox, deliver, warehouse, monkeypatch
):
    shuffle_counts = []
    original_checkpointed = links.checkpointed

    def checkpointed_spy(df: DataFrame) -> DataFrame:
        shuffle_counts.extend(count_shuffled_rows(df))
        return original_checkpointed(df)

    monkeypatch.setattr(links, "checkpointed", checkpointed_spy)
    polls = [(1, f"{minute // 60:02}:{minute % 60:02}:00", 1) for minute in range(1440)]
    deliver("link_traffic", make_status_polls("2025-04-05", *polls))
    links.emit_status_changes(stream_table(spark, inbox, "link_traffic"), warehouse)
    assert max(shuffle_counts) == 1


def test_restart_recovers_from_partial_partition_overwrite(
    spark, small, inbox, deliver, warehouse
):
    def run_stream() -> DataFrame:
        return links.maintain_link_peaks(
            stream_table(spark, inbox, "link_traffic"), warehouse
        )

    original_replace = StreamTable.replace

    def write_partially_and_fail(table, rows, hours):
        original_replace(table, rows.limit(5), hours)
        raise OSError("made-up failure")

    first_half, second_half = split_in_half(sample(small, "link_traffic"))
    deliver("link_traffic", first_half)
    run_stream()
    deliver("link_traffic", second_half)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamTable, "replace", write_partially_and_fail)
        run_stream()
    assert_matches_sql(run_stream(), links_sql.STREAM_LINK_PEAKS, small)


def make_segment(
    offset: int, start: str, end: str, received_at: str = "2025-04-09"
) -> dict:
    start_ms, end_ms = (
        int(at(f"{text}+00:00").timestamp()) * 1000 for text in (start, end)
    )
    return dict(zip(ENVELOPE_COLUMNS, ("b", offset, at(received_at)), strict=True)) | {
        "segment_start_time": start_ms,
        "segment_end_time": end_ms,
        "imsi": "001",
        "lte_start_cell_name": "13_101",
        "nr_cells": [{"nr_cell_label": "a"}],
    }


def test_late_segment_merges_sessions_across_days(run_in_parts):
    disjoint_segments = [
        make_segment(1, "2025-04-03 10:00", "2025-04-05 23:10"),
        make_segment(2, "2025-04-06 00:20", "2025-04-06 00:25"),
        make_segment(3, "2025-04-06 00:56", "2025-04-06 00:00"),
    ]
    late_segments = [make_segment(4, "2025-04-05 23:40", "2025-04-05 23:50")]
    parts = [
        make_arrow_table("session_records", rows)
        for rows in (disjoint_segments, late_segments)
    ]
    sessions_df = run_in_parts("session_records", parts, sessions.maintain_sessions)
    assert [row.segments for row in sessions_df.orderBy("start_ms").collect()] == [3, 1]


def test_each_session_row_is_emitted_once(awkward, run_in_parts):
    parts = split_in_half(sample(awkward, "session_records"))
    emitted_rows = sorted_rows(
        run_in_parts("session_records", parts, sessions.store_unique_rows)
    )
    flattened_rows = set(sorted_rows(run_sql(sessions_sql.SESSION_CELL_ROWS, awkward)))
    assert set(emitted_rows) <= flattened_rows
    assert sorted(row[0] for row in emitted_rows) == sorted(
        {row[0] for row in flattened_rows}
    )


def count_unique_rows(
    spark, inbox, warehouse, remember: str, *arrivals: tuple[str, str]
) -> int:
    for start, received_date in arrivals:
        message = make_segment(
            0, f"2025-04-05 {start}", "2025-04-05 12:00", f"2025-{received_date}"
        )
        add_file(
            inbox, "session_records", make_arrow_table("session_records", [message])
        )
    records = stream_table(spark, inbox, "session_records", files_per_batch=1)
    return sessions.store_unique_rows(records, warehouse, remember).count()


def test_deduplication_with_ttl_keeps_late_unseen_ids(spark, inbox, warehouse):
    arrivals = [
        ("10:00", "04-20"),
        ("10:00", "04-21"),
        ("10:30", "04-22"),
        ("11:00", "04-05"),
    ]
    assert count_unique_rows(spark, inbox, warehouse, "1 day", *arrivals) == 3


def test_deduplication_state_expires_after_ttl(spark, inbox, warehouse):
    ingest_and_count = partial(count_unique_rows, spark, inbox, warehouse, "1 second")
    assert ingest_and_count(("10:00", "04-05")) == 1
    time.sleep(2)
    assert [
        ingest_and_count(("11:00", "04-05")),
        ingest_and_count(("10:00", "04-05")),
    ] == [2, 3]


def make_day_rows(feed: str) -> list[dict]:
    """Build one day of data for a feed, with three rows per hour."""

    def make_row(n: int, timestamp: str) -> dict:
        if feed == "link_traffic":
            return {"devif": n, "sample_time": f"{timestamp}:00", "input_bps": 1e6}
        if feed == "session_records":
            return make_segment(n, timestamp, timestamp) | {"imsi": str(n)}
        if feed == "latency_rows":
            values = (*timestamp.split(), str(n), "1", "90", "60", "70", "5", "9")
            return dict(zip(LATENCY_HEADER_MAP.values(), values, strict=True))
        return {
            "file_name": "HOST1_pmresult_1526726664_15_202504050000_202504050015.csv.gz",
            "result_time": timestamp,
            "object_name": f"Cell Name=13_101_4G_A-{n}, eNodeB ID=1",
            "readings": [{"counter_id": "1526728261", "reading": "5"}],
        }

    return [
        make_row(n, f"2025-04-05 {hour:02}:15") for n in range(3) for hour in range(24)
    ]


def count_rows_by_file(warehouse: Warehouse) -> dict[Path, int]:
    files = Path(warehouse.root).rglob("part-*.parquet")
    return {file: pq.read_metadata(file).num_rows for file in files}


@pytest.fixture(scope="module")
def small_changes(request, spark, tmp_path_factory) -> dict[str, Future]:
    root = tmp_path_factory.mktemp("small_changes")
    catalog = make_df(
        spark, "devif bigint, instancia_0 string", [(n, "CORE") for n in range(3)]
    )
    tier_case = (
        "link_traffic",
        lambda polls, warehouse: links.maintain_tier_peaks(polls, catalog, warehouse),
    )

    def check(name: str) -> None:
        feed, job, *_ = STREAMING_TABLES.get(name, tier_case)
        inbox = f"{root}/{name}/inbox"
        warehouse = Warehouse(f"{root}/{name}/warehouse")
        *initial_rows, last_row = make_day_rows(feed)
        snapshots = []
        for rows in (initial_rows, [last_row]):
            add_file(inbox, feed, make_arrow_table(feed, rows))
            job(stream_table(spark, inbox, feed), warehouse)
            snapshots.append(count_rows_by_file(warehouse))
        rows_written = sum(
            count for file, count in snapshots[1].items() if file not in snapshots[0]
        )
        assert 0 < rows_written < sum(snapshots[0].values()) / 8

    return run_concurrently(request, check)


@pytest.mark.parametrize("name", [*STREAMING_TABLES, "tier_peaks"])
def test_single_row_update_rewrites_small_fraction_of_day(small_changes, name):
    small_changes[name].result()


def test_out_of_range_timestamps_share_two_partitions(spark, inbox, deliver, warehouse):
    years = [*range(1, 2000), *range(2101, 10_000)]
    polls = [{"devif": 1, "sample_time": f"{year:04}-06-01 10:00:00"} for year in years]
    deliver("link_traffic", make_arrow_table("link_traffic", polls))
    peaks = links.maintain_link_peaks(
        stream_table(spark, inbox, "link_traffic"), warehouse
    )
    assert peaks.count() == len(years)
    assert len(list(Path(warehouse.table("live_link_peaks")).glob("epoch_hour=*"))) == 2


def test_large_batch_is_split_into_ordered_chunks(spark):
    shuffled_df = spark.range(1043).repartition(5)
    chunks = [
        sorted(sorted_rows(chunk)) for chunk in split_batch(shuffled_df, ["id"], 100)
    ]
    assert chunks == [
        [(n,) for n in range(1043)[start : start + 100]]
        for start in range(0, 1043, 100)
    ]


def test_max_messages_applies_within_single_file(spark, medium, warehouse):
    batch_sizes = []
    stored_df = run_session_feed(
        spark,
        [FolderEndpoint(medium)],
        ParquetTarget(warehouse.table("rows"), ("session_date",)),
        warehouse,
        max_messages=400,
        before_insert=lambda messages, _: batch_sizes.append(messages.count()),
    )
    decoded = read_decoded_messages(spark, medium)
    assert (max(batch_sizes), sum(batch_sizes)) == (400, len(decoded))
    assert_matches_sql(stored_df, sessions_sql.FIRST_CELL_ROWS, session_records=decoded)


def test_refused_messages_are_quarantined_without_stopping_feed(
    spark, inbox, run_in_parts, warehouse
):
    def make_message(offset: int, *labels: str, volume: int = 2**31 - 1) -> dict:
        return make_segment(offset, "2025-04-05 10:00", "2025-04-05 10:01") | {
            "nr_cells": [{"nr_cell_label": label} for label in labels],
            "nr_erab": [{"nr_uplink_volume_bytes": volume}],
        }

    first_batch = [
        make_message(1, "a", "b", volume=2**31),
        make_message(2, "a"),
        make_message(3),
    ]
    second_batch = [
        make_message(4, "a", "b", "c"),
        make_message(5, "c"),
        make_message(6, "d", "x" * 250),
    ]
    parts = [
        encode_messages(make_arrow_table("session_records", part))
        for part in (first_batch, second_batch)
    ]
    parts.insert(
        0, make_arrow_table("session_messages", [("b", 0, at("2025-04-09"), None)])
    )
    limits = ColumnLimits({"nrerab_nruplinkvolumebytes": "int"}, max_text=255)
    target = ParquetTarget(warehouse.table("rows"), limits=limits)
    outcomes = run_in_parts(
        "session_messages",
        parts,
        lambda _, warehouse: run_audited_session_feed(
            spark, [FolderEndpoint(inbox)], target, warehouse
        ),
    )
    expected_outcomes = (
        "undecodable refused stored rejected stored duplicate refused".split()
    )
    expected = zip(range(7), expected_outcomes, [0, 0, 1, 0, 2, 0, 0], strict=True)
    assert_same_rows(
        outcomes.select("msg_offset", "outcome", "inserted_rows"), expected
    )
    assert_same_rows(target.read(spark, "nrcells_nrcelllabel string"), zip("abc"))
    quarantined_df = spark.read.parquet(warehouse.quarantine("session_feed_upsert"))
    assert dict(sorted_rows(quarantined_df.select("msg_offset", "reason"))) == {
        0: "undecodable",
        1: "does_not_fit_nrerab_nruplinkvolumebytes",
        3: "no_5g_cells",
        6: "does_not_fit_id",
    }
    runs = spark.read.parquet(warehouse.findings("session_feed_runs")).orderBy(
        "finished_at"
    )
    assert [run.refused for run in runs.collect()] == [0, 1, 1, 1]


def test_counter_files_are_ingested_once_and_unmodified(
    spark, awkward, run_in_parts, warehouse
):
    landed_files = sample(awkward, "landed_files")
    dictionary = read_table(spark, awkward, "counter_dictionary")
    run_in_parts(
        "landed_files",
        split_in_half(landed_files, ["landed_at"]),
        lambda files, warehouse: counters.ingest_new_files(
            files, dictionary, warehouse
        ),
    )
    sql = f"""
    SELECT landed_files.* FROM landed_files
    JOIN ({counters_sql.COUNTER_FILE_INGEST}) USING (file_name, landed_at)
    """
    ingested_df = counters.get_ingested_files(spark, warehouse)
    assert_matches_sql(ingested_df.select(*landed_files.column_names), sql, awkward)
    malformed_df = spark.read.parquet(warehouse.findings("malformed_dictionary_ids"))
    assert ("x1",) in sorted_rows(malformed_df.select("counter_id"))


@pytest.mark.parametrize(
    ("keep_replays", "sql"),
    [(False, sessions_sql.FIRST_CELL_ROWS), (True, sessions_sql.SESSION_CELL_ROWS)],
    ids=["upsert", "append"],
)
def test_session_feed(
    spark, awkward, inbox, run_in_parts, warehouse, keep_replays, sql
):
    target = ParquetTarget(warehouse.table("rows"), ("session_date",))
    stored_df = run_in_parts(
        "session_messages",
        split_in_half(
            encode_messages(sample(awkward, "session_records")),
            ["received_at", *ENVELOPE_COLUMNS[:2]],
        ),
        lambda _, warehouse: run_session_feed(
            spark, [FolderEndpoint(inbox)], target, warehouse, keep_replays=keep_replays
        ),
    )
    assert_matches_sql(stored_df, sql, awkward)
    (quarantine_dir,) = Path(warehouse.quarantine("")).iterdir()
    rejected_sql = f"""
    SELECT msg_offset, reject_reason AS reason FROM ({sessions_sql.SESSION_VALIDATION})
    WHERE NOT accepted
    """
    quarantined_df = spark.read.parquet(str(quarantine_dir)).select(
        "msg_offset", "reason"
    )
    assert_matches_sql(quarantined_df, rejected_sql, awkward)


def test_session_feeds_match_decoded_sample_messages(spark, medium):
    decoded = read_decoded_messages(spark, medium)
    assert 0 < decoded["decoded"].to_pylist().count(False) < len(decoded) / 20
    upserted_df = session_feed_upsert(spark, medium)
    appended_df = session_feed_append(spark, medium)
    assert_matches_sql(
        upserted_df, sessions_sql.FIRST_CELL_ROWS, session_records=decoded
    )
    assert_matches_sql(
        appended_df, sessions_sql.SESSION_CELL_ROWS, session_records=decoded
    )


def test_malformed_payloads_are_quarantined_per_batch(spark, inbox, deliver, warehouse):
    # Deliberately malformed payloads: truncated, invalid UTF-8, null and empty.
    for offset, payload in enumerate([b"\x1a\x05ab", b"\x1a\x01\xff", None, b""]):
        message = ("b", offset, at("2025-04-07"), payload)
        deliver("session_messages", make_arrow_table("session_messages", [message]))
    target = ParquetTarget(warehouse.table("rows"))
    stored_df = run_session_feed(spark, [FolderEndpoint(inbox, 2)], target, warehouse)
    assert stored_df.isEmpty()
    assert len(list(Path(warehouse.checkpoint("")).glob("*/commits/[0-9]"))) == 2
    reasons = spark.read.parquet(warehouse.quarantine("session_feed_upsert")).select(
        "reason"
    )
    assert_same_rows(reasons, [("undecodable",)] * 3 + [("missing_start_time",)])


def test_decoding_round_trips_with_pascal_case_field_names(spark, small):
    descriptor_set = descriptor_pb2.FileDescriptorSet.FromString(
        RecordSchema.standard().descriptor_set
    )
    for message in descriptor_set.file[0].message_type:
        for field in message.field:
            field.name = field.name.title().replace("_", "")
    records = sample(small, "session_records")
    schema = RecordSchema(descriptor_set.SerializeToString(), "Session")
    messages = spark.createDataFrame(
        encode_messages(records), TABLE_SCHEMAS["session_messages"]
    )
    decoded = decode_sessions(messages, schema)
    reencoded = encode_messages(decoded.select(*records.column_names).toArrow())
    assert sorted(reencoded["payload"].to_pylist()) == sorted(
        encode_messages(records)["payload"].to_pylist()
    )


def test_kafka_endpoint_reads_from_earliest_offset_and_adds_broker_id(spark):
    endpoint = KafkaEndpoint("north", "kafka.example:9092", "sessions")
    options = endpoint.reader_options(max_messages=500)
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "earliest",
        "500",
    )
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    kafka_df = make_df(spark, schema, [(2, 7, at("2025-04-07 10:00+00:00"), b"x")])
    assert_same_rows(
        endpoint.as_messages(kafka_df), [("north", 2, 7, at("2025-04-07 10:00"), b"x")]
    )
