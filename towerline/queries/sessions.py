"""Queries over the 5G session stream."""

from pyspark.sql import DataFrame, SparkSession

from towerline.jobs import sessions as jobs
from towerline.models.throughput import predict_throughput
from towerline.plans import counters, coverage, mobility, session_usage
from towerline.plans.sessions import FLAT_COLUMNS, build_cell_rows
from towerline.sinks.targets import ColumnLimits, ParquetTarget
from towerline.sinks.warehouse import Warehouse
from towerline.sources.session_messages import FolderEndpoint
from towerline.sources.tables import read_table, stream_table
from towerline.streaming import sessions as streams
from towerline.streaming.session_feed import run_audited_session_feed, run_session_feed


def _read_session_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "session_records")


def _run_feed(spark: SparkSession, folder: str, keep_replays: bool) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    target = ParquetTarget(warehouse.table("session_rows"), ("session_date",))
    endpoints = [FolderEndpoint(folder)]
    return run_session_feed(
        spark, endpoints, target, warehouse, keep_replays=keep_replays
    )


def session_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the encoded stream and return the session table, deduplicated by id."""
    return _run_feed(spark, folder, keep_replays=False)


def session_feed_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the rows of every accepted message, including replays, and return the session table."""
    return _run_feed(spark, folder, keep_replays=True)


def session_feed_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's ingestion outcome for a sink with 32-bit integer and text length limits."""
    warehouse = Warehouse.scratch(spark)
    int_columns = (
        "nrcells_durationms",
        "nrerab_nruplinkvolumebytes",
        "nrerab_nrdownlinkvolumebytes",
    )
    limits = ColumnLimits(dict.fromkeys(int_columns, "int"), max_text=255)
    target = ParquetTarget(
        warehouse.table("session_rows"), ("session_date",), limits=limits
    )
    outcomes = run_audited_session_feed(
        spark, [FolderEndpoint(folder)], target, warehouse
    )
    return outcomes.drop("msg_partition")


def session_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session message's validation status and reject reason, if any."""
    return jobs.validate_messages(
        _read_session_records(spark, folder), Warehouse.scratch(spark)
    )


def session_cell_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten decoded session records to one row per segment and 5G cell."""
    return build_cell_rows(_read_session_records(spark, folder)).select(*FLAT_COLUMNS)


def session_cell_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate subscribers, duration, data volume and signal strength per 5G cell and day."""
    return jobs.store_daily_cell_rollup(
        _read_session_records(spark, folder), Warehouse.scratch(spark)
    )


def subscriber_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subscriber's daily 5G usage and the cell that served them longest."""
    return session_usage.aggregate_subscriber_daily(
        _read_session_records(spark, folder)
    )


def cell_peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily peak number of concurrent session segments per 4G anchor cell."""
    return session_usage.compute_anchor_peak_concurrency(
        _read_session_records(spark, folder)
    )


def coverage_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 5G signal strength and the dominant cell per geographic grid tile."""
    return coverage.build_coverage_tiles(_read_session_records(spark, folder))


def coverage_holes(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous areas of weak 5G signal and count the affected subscribers in each."""
    return coverage.coverage_holes(_read_session_records(spark, folder))


def cell_overshoot(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each 5G cell's range and how often it serves locations closer to another site."""
    return coverage.cell_overshoot(_read_session_records(spark, folder))


def session_counter_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile 5G session downlink volume with the radio counters, per site and hour."""
    records = read_table(spark, folder, "counter_rows")
    kpis = counters.quarter_hour_kpis(
        counters.select_feed_records(records, counters.QUARTER_HOURLY)
    )
    return session_usage.reconcile_with_counters(
        _read_session_records(spark, folder), kpis
    )


def cell_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count subscriber transitions from one 5G cell to another."""
    return mobility.extract_cell_moves(_read_session_records(spark, folder))


def cell_ping_pongs(spark: SparkSession, folder: str) -> DataFrame:
    """Find cell pairs with ping-pong handovers, where subscribers quickly return to the source cell."""
    return mobility.ping_pongs(_read_session_records(spark, folder))


def cell_mobility_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank 5G cells by their centrality in the cell transition graph."""
    return mobility.compute_mobility_rank(cell_transitions(spark, folder))


def cell_mobility_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster 5G cells into zones so that most subscriber transitions stay within a zone."""
    return mobility.detect_mobility_zones(cell_transitions(spark, folder))


def approx_distinct_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct subscribers per cell and day, with rollups, from stored daily sketches."""
    sketches = jobs.store_subscriber_sketches(
        _read_session_records(spark, folder), Warehouse.scratch(spark)
    )
    return session_usage.estimate_distinct_subscribers(sketches)


def approx_heavy_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: subscribers that account for a large share of session messages."""
    return session_usage.find_heavy_subscribers(_read_session_records(spark, folder))


def session_throughput_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each segment's downlink throughput with a prediction from signal, cell, location and time."""
    return predict_throughput(_read_session_records(spark, folder))


def stream_session_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flattened session rows after streaming deduplication of replayed messages."""
    records = stream_table(spark, folder, "session_records")
    return streams.store_unique_rows(records, Warehouse.scratch(spark))


def stream_cell_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a streaming table of load per 5G cell and 15-minute window."""
    records = stream_table(spark, folder, "session_records")
    return streams.maintain_cell_quarters(records, Warehouse.scratch(spark))


def stream_subscriber_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a streaming table of sessions by sessionizing each subscriber's segments."""
    records = stream_table(spark, folder, "session_records")
    return streams.maintain_sessions(records, Warehouse.scratch(spark))
