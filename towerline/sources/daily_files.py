"""Readers for the router pollers' daily Parquet files, which are dated only by file name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.functions.times import COMPACT_DAY_FORMAT, as_date, parse_timestamp
from towerline.schemas import TABLE_SCHEMAS
from towerline.sources.tables import create_empty_df

# Maps poller column names to feed column names, where they differ by more than case.
POLLER_COLUMN_MAP = {
    "time": "sample_time",
    "input": "input_bps",
    "output": "output_bps",
}


def _read_daily_files(
    spark: SparkSession, pattern: str, feed: str, date_col: str
) -> DataFrame:
    """Read a feed's files. The date comes from file metadata, so filters on it prune files."""
    date_prefix = F.substring("_metadata.file_name", 1, len(COMPACT_DAY_FORMAT))
    df = (
        spark.read.parquet(pattern)
        .withColumn(date_col, as_date(parse_timestamp(date_prefix, COMPACT_DAY_FORMAT)))
        .withColumnsRenamed(POLLER_COLUMN_MAP)
    )
    typed_cols = [
        F.col(name).cast(dtype)
        for name, dtype in create_empty_df(spark, TABLE_SCHEMAS[feed]).dtypes
    ]
    return df.filter(F.col(date_col).isNotNull()).select(*typed_cols)


def read_traffic_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the ``yyyyMMdd...`` files matching a glob into the ``link_traffic`` schema."""
    return _read_daily_files(spark, pattern, "link_traffic", "file_date")


def read_snapshot_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the ``yyyyMMdd...`` files matching a glob into the ``interface_snapshots`` schema."""
    return _read_daily_files(spark, pattern, "interface_snapshots", "snapshot_date")
