"""Streaming jobs for decoded session records: deduplication, live cell load and sessionization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.functions.times import from_epoch_millis
from towerline.operators.combine import merge_rows_by_max
from towerline.plans import session_usage
from towerline.plans.sessions import (
    FLAT_COLUMNS,
    SEGMENT_KEY,
    SESSION_GAP_MS,
    START_RANGE_MS,
    build_cell_rows,
)
from towerline.scratch import as_lookup, checkpointed
from towerline.sinks.warehouse import Warehouse
from towerline.sources.tables import read_parquet
from towerline.streaming.dedupe import deduplicate_stream
from towerline.streaming.running import StreamTable, process_available_batches

CELL_SEGMENT_SCHEMA = """
    session_date date, nr_cell_label string, imsi string, segment_start_time bigint,
    duration_ms bigint, downlink_bytes bigint
"""
CELL_QUARTER_HOUR_SCHEMA = """
    session_date date, nr_cell_label string, window_start timestamp_ntz,
    segments bigint, subscribers bigint, duration_ms bigint, downlink_bytes bigint
"""
SEEN_SEGMENT_SCHEMA = "session_date date, imsi string, start_ms bigint"
SESSIONS = (
    "session_date date, imsi string, start_ms bigint, end_ms bigint, segments bigint"
)


def store_unique_rows(
    records: DataFrame, warehouse: Warehouse, remember: str | None = None
) -> DataFrame:
    """Append flattened session rows, deduplicated by ID using Spark's state store."""
    name = "unique_session_rows"
    deduplicated_df = deduplicate_stream(
        build_cell_rows(records).select(*FLAT_COLUMNS), "id", remember
    )
    writer = deduplicated_df.writeStream.format("parquet").trigger(availableNow=True)
    path = warehouse.table(name)
    writer.start(path, checkpointLocation=warehouse.checkpoint(name)).awaitTermination()
    return read_parquet(records.sparkSession, path, deduplicated_df.schema)


def maintain_cell_quarters(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update each 5G cell's load per 15-minute window, counting replayed segments only once."""
    name = "live_cell_quarters"
    start_time = from_epoch_millis("segment_start_time")
    segments_table = StreamTable(
        warehouse, name, "live_cell_segments", start_time, CELL_SEGMENT_SCHEMA
    )
    cell_load_table = StreamTable(
        warehouse, name, name, "window_start", CELL_QUARTER_HOUR_SCHEMA
    )
    key_columns = ["session_date", "nr_cell_label", *SEGMENT_KEY]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hours = segments_table.upsert(
            batch_df, batch_id, lambda df: merge_rows_by_max(df, key_columns)
        ).hours
        segments_df = segments_table.read(batch_df.sparkSession, hours)
        cell_load_table.replace(session_usage.cell_quarters(segments_df), hours)

    process_available_batches(
        session_usage.extract_cell_segments(records),
        process_batch,
        warehouse.checkpoint(name),
    )
    return cell_load_table.read(records.sparkSession).drop("session_date")


def maintain_sessions(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally sessionize segments, merging sessions that a late segment connects.

    Sessions are partitioned by end hour, so a batch can skip partitions that are too old to merge
    with any of its segments.
    """
    name = "subscriber_sessions"
    start_time = from_epoch_millis("start_ms")
    end_time = from_epoch_millis(F.least("end_ms", F.lit(START_RANGE_MS[1])))
    seen_segments_table = StreamTable(
        warehouse, name, "subscriber_segments", start_time, SEEN_SEGMENT_SCHEMA
    )
    sessions_table = StreamTable(warehouse, name, name, end_time, SESSIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        intervals_df = checkpointed(
            merge_rows_by_max(batch_df, ["session_date", "imsi", "start_ms"])
        )
        seen_update = seen_segments_table.upsert(
            intervals_df.drop("end_ms"), batch_id, lambda df: df.distinct()
        )
        end_hours = sessions_table.hours_of(intervals_df)
        snapshot_df = sessions_table.begin(
            batch_df.sparkSession,
            batch_id,
            end_hours | _find_merge_candidate_hours(sessions_table, intervals_df),
        )
        combined_df = snapshot_df.unionByName(
            _count_new_segments(intervals_df, seen_update.before)
        )
        sessions_table.replace(
            session_usage.sessionize(combined_df),
            end_hours | sessions_table.hours_of(snapshot_df),
        )

    process_available_batches(
        session_usage.extract_segment_intervals(records),
        process_batch,
        warehouse.checkpoint(name),
    )
    return sessions_table.read(records.sparkSession).drop("session_date")


def _find_merge_candidate_hours(
    sessions_table: StreamTable, intervals_df: DataFrame
) -> set[int]:
    """Return the hour partitions with sessions that may merge with their subscriber's new intervals."""
    stored_hours = sessions_table.stored_hours(intervals_df.sparkSession)
    earliest_ends_df = intervals_df.select(
        (F.col("start_ms") - SESSION_GAP_MS).alias("end_ms")
    )
    if not stored_hours or not (
        earliest_end_hours := sessions_table.hours_of(earliest_ends_df)
    ):
        return set()
    min_hour = min(earliest_end_hours)
    time_bounds = F.min("start_ms").alias("from"), F.max("end_ms").alias("to")
    return sessions_table.hours_of(
        sessions_table.read(
            intervals_df.sparkSession,
            [hour for hour in stored_hours if hour >= min_hour],
        )
        .join(as_lookup(intervals_df.groupBy("imsi").agg(*time_bounds)), "imsi")
        .filter(F.col("end_ms") >= F.col("from") - SESSION_GAP_MS)
        .filter(F.col("start_ms") - SESSION_GAP_MS <= F.col("to"))
    )


def _count_new_segments(intervals_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Add a ``segments`` count of 1 for new intervals and 0 for replayed ones.

    Replays are kept because they may have a later end time.
    """
    zero_counts_df = seen_df.withColumn("segments", F.lit(0))
    return intervals_df.join(zero_counts_df, seen_df.columns, "left").fillna(
        {"segments": 1}
    )
