"""Streaming jobs for radio counters: file ingestion and incremental KPI updates."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.days import Days
from towerline.operators.combine import restrict_to_keys
from towerline.operators.costly import spread
from towerline.plans import counters
from towerline.scratch import as_lookup, cached
from towerline.sinks.targets import ParquetTarget, write_ignore_conflicts
from towerline.sinks.warehouse import Warehouse
from towerline.sources.counter_files import with_counter_file_fields
from towerline.sources.deliveries import deduplicate_deliveries
from towerline.streaming.running import StreamTable, process_available_batches

log = logging.getLogger(__name__)

INGESTED_FILES_SCHEMA = """
    file_name string, host string, family string, minutes int, file_date date,
    period_start timestamp_ntz, period_end timestamp_ntz, landed_at timestamp_ntz, file_bytes binary
"""
LIVE_KPIS_SCHEMA = """
    file_date date, site string, cell string, tech string, period_start_time timestamp_ntz,
    vol double, thrput double, ccusers double, user_thrput double, last_landed_at timestamp_ntz,
    volume double, users double
"""


def ingest_new_files(
    landing_df: DataFrame, dictionary_df: DataFrame, warehouse: Warehouse
) -> None:
    """Ingest the first delivery of each new counter file whose family is in the dictionary.

    The raw bytes are stored unchanged, partitioned by ``file_date`` and ``minutes``.
    """
    _report_malformed_ids(dictionary_df, warehouse)
    families_df = as_lookup(
        counters.parse_dictionary_entries(dictionary_df).select("family").distinct()
    )
    files_df = with_counter_file_fields(landing_df)
    matched_df = restrict_to_keys(files_df, families_df, ["family"])
    target = ParquetTarget(warehouse.table("counter_files"), ("file_date", "minutes"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        earliest_df = deduplicate_deliveries(batch_df, F.min)
        write_ignore_conflicts(earliest_df, target, ["file_name"], "file_date")

    process_available_batches(
        matched_df, process_batch, warehouse.checkpoint("counter_files")
    )


def get_ingested_files(
    spark: SparkSession, warehouse: Warehouse, days: Days | None = None
) -> DataFrame:
    """Return the files stored by ``ingest_new_files``, optionally filtered to a date range."""
    return warehouse.load(
        spark, "counter_files", INGESTED_FILES_SCHEMA, "file_date", days
    )


def _report_malformed_ids(dictionary_df: DataFrame, warehouse: Warehouse) -> None:
    path = warehouse.findings("malformed_dictionary_ids")
    malformed_df = counters.find_malformed_entries(dictionary_df)
    malformed_df.write.parquet(path, mode="overwrite")
    if not malformed_df.isEmpty():
        log.warning(
            "the counter dictionary has ids that are not whole numbers; see %s", path
        )


def maintain_cell_kpis(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert quarter-hour cell KPIs from a stream of counter records, which may be out of order.

    The table stores the maximum readings alongside the KPIs so that new records can update them.
    """
    name = "live_cell_kpis"
    table = StreamTable(warehouse, name, name, "period_start_time", LIVE_KPIS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(spread(batch_df)) as cached_df:
            feed_records_df = counters.select_feed_records(
                cached_df, counters.QUARTER_HOURLY
            )
            readings_df = counters.extract_quarter_hour_readings(feed_records_df)
            table.upsert(readings_df, batch_id, counters.measure_quarter_hours)

    projected_df = records.select(
        "file_name", "landed_at", "result_time", "object_name", "readings"
    )
    process_available_batches(projected_df, process_batch, warehouse.checkpoint(name))
    return table.read(records.sparkSession).drop("volume", "users")
