"""Queries over round-trip latency probes."""

from pyspark.sql import DataFrame, SparkSession

from towerline.jobs.latency import load_latency_archives, monitor_exports
from towerline.plans import latency
from towerline.sinks.targets import WRITE_BATCH_SIZE, ParquetTarget
from towerline.sinks.warehouse import Warehouse
from towerline.sources.latency_archives import (
    count_exports_per_day,
    with_archive_fields,
)
from towerline.sources.tables import read_table, stream_table
from towerline.streaming.latency import maintain_alerts


def latency_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed samples from all landed probe archives into a table and return them."""
    warehouse = Warehouse.scratch(spark)
    target = ParquetTarget(
        warehouse.table("latency_samples"), batch_rows=WRITE_BATCH_SIZE
    )
    return load_latency_archives(
        read_table(spark, data_dir, "landed_files"), target, warehouse
    )


def latency_exports_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archives per export task and day to reveal missing and duplicate exports."""
    archives_df = with_archive_fields(read_table(spark, data_dir, "landed_files"))
    return count_exports_per_day(archives_df)


def latency_export_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges when a known task's export was missing, duplicated or unreadable."""
    landed_files_df, records_df = (
        read_table(spark, data_dir, table) for table in ("landed_files", "latency_rows")
    )
    file_names_df = (
        landed_files_df.select("file_name")
        .union(records_df.select("file_name"))
        .distinct()
    )
    return monitor_exports(
        landed_files_df, with_archive_fields(file_names_df), Warehouse.scratch(spark)
    )


def latency_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse extracted probe records into typed samples, dropping incomplete records."""
    return latency.parse_samples(read_table(spark, data_dir, "latency_rows"))


def latency_node_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate latency and packet loss per base station and day."""
    return latency.aggregate_station_days(read_table(spark, data_dir, "latency_rows"))


def latency_load_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between backhaul latency and radio traffic for each site."""
    return latency.compute_load_correlation(
        read_table(spark, data_dir, "latency_rows"),
        read_table(spark, data_dir, "cell_kpi_history"),
    )


def stream_latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain streaming alerts for high loss or latency per station and one-hour sliding window."""
    return maintain_alerts(
        stream_table(spark, data_dir, "latency_rows"), Warehouse.scratch(spark)
    )
