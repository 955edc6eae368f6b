"""Queries over radio counter files and their records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.jobs import counters as jobs
from towerline.plans import counter_deliveries, counters
from towerline.plans.counters import HOURLY, QUARTER_HOURLY
from towerline.sinks.warehouse import Warehouse
from towerline.sources.tables import read_table, stream_table
from towerline.streaming import counters as streams


def counter_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest counter files from the landing stream, deduplicated by file name."""
    warehouse = Warehouse.scratch(spark)
    landing_stream = stream_table(spark, data_dir, "landed_files")
    streams.ingest_new_files(
        landing_stream, read_table(spark, data_dir, "counter_dictionary"), warehouse
    )
    ingested_df = streams.get_ingested_files(spark, warehouse)
    return ingested_df.withColumn(
        "size_bytes", F.length("file_bytes").cast("long")
    ).drop("file_bytes")


def counter_feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 15-minute file feed end to end, from landed gzip files to stored cell KPIs."""
    landing_stream = stream_table(spark, data_dir, "landed_files")
    dictionary_df = read_table(spark, data_dir, "counter_dictionary")
    return jobs.run_file_feed(
        landing_stream, dictionary_df, Warehouse.scratch(spark), QUARTER_HOURLY
    )


def counter_feed_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly file feed's cell KPIs directly from all landed gzip files."""
    landed_files_df = read_table(spark, data_dir, "landed_files")
    return jobs.store_kpis_from_files(landed_files_df, Warehouse.scratch(spark), HOURLY)


def counter_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings from landed counter files in long format, skipping corrupt files."""
    landed_files_df = read_table(spark, data_dir, "landed_files")
    return jobs.scan_counter_files(landed_files_df, Warehouse.scratch(spark))


def cell_kpi_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute volume, throughput and user counts for 4G and 5G cells."""
    records_df = read_table(spark, data_dir, "counter_rows")
    return jobs.store_kpis(records_df, Warehouse.scratch(spark), QUARTER_HOURLY)


def cell_kpi_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly KPIs for the file feed's cells using the 4G formulas."""
    records_df = read_table(spark, data_dir, "counter_rows")
    return jobs.store_kpis(records_df, Warehouse.scratch(spark), HOURLY)


def stream_cell_kpi_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert 15-minute KPIs from the counter record stream and return the final table."""
    records_stream = stream_table(spark, data_dir, "counter_rows")
    return streams.maintain_cell_kpis(records_stream, Warehouse.scratch(spark))


def cell_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how each object name is parsed, exposing names that match no rule."""
    return counters.summarize_name_resolution(
        read_table(spark, data_dir, "counter_rows")
    )


def named_counter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings per cell and period, joined to their names in the counter dictionary."""
    return counters.apply_counter_dictionary(
        read_table(spark, data_dir, "counter_rows"),
        read_table(spark, data_dir, "counter_dictionary"),
    )


def file_ledger_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which deliveries pass deduplication against a processed-file ledger with a TTL."""
    records_df = read_table(spark, data_dir, "counter_rows")
    return jobs.deduplicate_deliveries(records_df, Warehouse.scratch(spark))


def counter_delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivery's delay and whether it missed the final run for its date."""
    return counter_deliveries.compute_delivery_lateness(
        read_table(spark, data_dir, "counter_rows")
    )


def counter_feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and redelivered counter files per day, host and family."""
    return counter_deliveries.compute_feed_completeness(
        read_table(spark, data_dir, "counter_rows")
    )


def counter_redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that changed between deliveries and flag corrections masked by the maximum."""
    return counter_deliveries.find_redelivery_conflicts(
        read_table(spark, data_dir, "counter_rows")
    )
