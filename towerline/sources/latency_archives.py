"""Exports of round-trip (TWAMP) probes: one ZIP archive per export task and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.days import Days
from towerline.functions.numbers import or_zero
from towerline.functions.times import COMPACT_DAY_FORMAT, as_date, parse_timestamp
from towerline.operators.periods import filter_period, prefilter_by_date_substring
from towerline.sources import packed_csv
from towerline.sources.deliveries import deduplicate_deliveries, scan_with_path_fields

ARCHIVE_NAME_PATTERN = r"^twamp_v01_\d+_\d{14}(?:DST)?\.zip\z"
PREAMBLE_LINES = 5
# Maps CSV header names to output column names.
LATENCY_HEADER_MAP = {
    "Date": "date_text",
    "Time": "time_text",
    "eNodeB Name": "enodeb_name",
    "Sender Index": "sender_index",
    "VS.BSTWAMP.MaxRttDelay(ms)": "max_rtt",
    "VS.BSTWAMP.MinRttDelay(ms)": "min_rtt",
    "VS.BSTWAMP.Rtt.Means(ms)": "mean_rtt",
    "VS.BSTWAMP.Sender.RxPackets(packet)": "rx_packets",
    "VS.BSTWAMP.Sender.TxPackets(packet)": "tx_packets",
}


def with_archive_fields(deliveries_df: DataFrame) -> DataFrame:
    """Filter to latency archives and add their ``task`` and ``export_day`` (``yyyyMMdd``)."""
    archives_df = scan_with_path_fields(
        deliveries_df, ARCHIVE_NAME_PATTERN, {"task": 3, "export_day": 4}
    )
    return archives_df.withColumn("export_day", F.substring("export_day", 1, 8))


def parse_export_date() -> Column:
    """Parse ``export_day`` as a date, returning null if it is invalid."""
    return as_date(parse_timestamp("export_day", COMPACT_DAY_FORMAT))


def filter_by_export_day(archives_df: DataFrame, days: Days | None) -> DataFrame:
    """Filter archives to a date range by file name, so that other files are never opened."""
    dated_df = prefilter_by_date_substring(
        archives_df, "file_name", "_", days
    ).withColumn("_day", parse_export_date())
    return filter_period(dated_df, "_day", days).drop("_day")


def build_export_calendar(archives_df: DataFrame, days: Days | None) -> DataFrame:
    """Return one ``export_day`` row per day in ``days``, defaulting to the archives' date range."""
    if days is None:
        bounds_df = archives_df.agg(
            F.min(parse_export_date()).alias("first"),
            F.max(parse_export_date()).alias("last"),
        )
    else:
        bound_cols = {"first": F.lit(days.first), "last": F.lit(days.last)}
        bounds_df = archives_df.sparkSession.range(1).withColumns(bound_cols)
    epoch_days_df = bounds_df.select(
        F.explode(F.sequence(F.unix_date("first"), F.unix_date("last")))
    )
    compact_date = F.replace(F.date_from_unix_date("col").cast("string"), F.lit("-"))
    calendar_df = epoch_days_df.select(compact_date.alias("export_day"))
    return calendar_df.union(
        filter_by_export_day(archives_df, days).select("export_day")
    ).distinct()


def create_tasks_df(spark: SparkSession, tasks: Sequence[str]) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.lit(list(tasks)).cast("array<string>")).alias("task")
    )


def read_zipped_csv(archives_df: DataFrame) -> DataFrame:
    """Read the latest delivery of each archive into chunks and flag unreadable files."""
    latest_df = deduplicate_deliveries(archives_df, F.max)
    chunks_df = packed_csv.read_packed_csv(latest_df, "zip", skip_lines=PREAMBLE_LINES)
    return packed_csv.flag_missing_headers(chunks_df, LATENCY_HEADER_MAP)


def parse_latency_records(chunks_df: DataFrame) -> DataFrame:
    """Return one row with nine string fields for each record in the readable archives."""
    return packed_csv.select_by_header(chunks_df, LATENCY_HEADER_MAP)


def count_exports_per_day(
    archives_df: DataFrame, days: Days | None = None, expected_tasks: Sequence[str] = ()
) -> DataFrame:
    """Count ``archives`` per task for each day from ``build_export_calendar``. One is expected.

    Includes the expected tasks and every task that has ever exported, so outages show as zeros.
    """
    tasks_df = archives_df.select("task").union(
        create_tasks_df(archives_df.sparkSession, expected_tasks)
    )
    calendar_days = (
        build_export_calendar(archives_df, days)
        .agg(F.collect_list("export_day"))
        .scalar()
    )
    counts_df = archives_df.groupBy("task", "export_day").agg(
        F.count_distinct("file_name").alias("n")
    )
    return (
        tasks_df.distinct()
        .withColumn("export_day", calendar_days)
        .withColumn("export_day", F.explode("export_day"))
        .join(counts_df, ["task", "export_day"], "left")
        .select("task", "export_day", or_zero("n").alias("archives"))
    )
