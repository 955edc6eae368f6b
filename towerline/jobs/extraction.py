"""Hourly extraction of the management databases' counter tables to gzip CSV."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.days import Hours
from towerline.functions.times import (
    COMPACT_HOUR_FORMAT,
    format_timestamp,
    timestamp_ntz_literal,
)
from towerline.operators.combine import union_all
from towerline.plans.database_feed import (
    TABLE_HOUR_KEYS,
    summarize_hour_status,
    filter_hours_with_lookahead,
    pending_hours,
    with_period_columns,
)
from towerline.scratch import as_lookup, checkpointed
from towerline.sinks.partitioned import write_delimited
from towerline.sinks.warehouse import Warehouse
from towerline.sources.deliveries import read_partitioned_files
from towerline.sources.packed_csv import read_extracts
from towerline.sources.tables import PartitionFolders, read_delimited

LAG_HOURS = 6
COUNTER_EXTRACTS = "db_counters"

_PARTITION_SCHEMA = "hour string, source_table string"
# Spark reads an empty partition value back as null.
_UNNAMED_TABLE = {"source_table": ""}


def get_run_hours(run_time: datetime) -> Hours:
    """Return the hour that a scheduled run extracts."""
    return Hours.behind(run_time, LAG_HOURS)


def extract_counter_hours(
    sources: Sequence[DataFrame],
    warehouse: Warehouse,
    hours: Hours | None = None,
    expected_tables: Sequence[str] = (),
) -> DataFrame:
    """Extract the closed hours of each counter table and return the status of every hour.

    ``sources`` follow the ``db_counters`` feed schema. They are read twice, so pass a ``staged``
    copy of the ``read_jdbc_slice`` output. Open and empty hours, including those of
    ``expected_tables`` with no rows, are recorded in the findings for a later retry. An hour that
    was already extracted stays closed and keeps its extract, even if the following hour has since
    disappeared from the source.
    """
    spark = sources[0].sparkSession
    path = warehouse.extract(COUNTER_EXTRACTS)
    source_dfs = [
        with_period_columns(filter_hours_with_lookahead(df, hours))
        for df in _union_by_schema(sources)
    ]
    status = summarize_hour_status(
        union_all(df.select(*TABLE_HOUR_KEYS, "db_instance") for df in source_dfs)
    )
    if hours is not None:
        status = status.filter(F.col("hour_start") < timestamp_ntz_literal(hours.end))
    status = checkpointed(
        status.withColumn("hour", format_timestamp("hour_start", COMPACT_HOUR_FORMAT))
    )

    closed_hours = as_lookup(status.filter("closed").select(*TABLE_HOUR_KEYS, "hour"))
    for df in source_dfs:
        extract = df.join(closed_hours, list(TABLE_HOUR_KEYS)).drop(
            "period", "hour_start"
        )
        write_delimited(extract, path, ["hour", "source_table"])

    status = checkpointed(
        status.join(
            _count_stored_rows(spark, path, hours), ["source_table", "hour"], "left"
        )
        .fillna({"extracted_rows": 0})
        .withColumn("closed", F.col("closed") | (F.col("extracted_rows") > 0))
        .drop("hour")
    )
    _report_pending(status, warehouse, hours, expected_tables)
    return status


def read_counter_extracts(
    spark: SparkSession,
    warehouse: Warehouse,
    columns: Sequence[str],
    hours: Hours | None = None,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``columns`` from the stored extracts as strings, using each file's own header."""
    path = warehouse.extract(COUNTER_EXTRACTS)
    files = read_partitioned_files(
        spark, path, _PARTITION_SCHEMA, _hour_partition_dirs(hours)
    )
    files = files.fillna(_UNNAMED_TABLE)
    if tables is not None:
        files = files.filter(F.col("source_table").isin(tables))
    return read_extracts(files, columns).select("source_table", *columns)


def _hour_partition_dirs(hours: Hours | None) -> PartitionFolders:
    return None if hours is None else [f"hour={hour:%Y%m%d%H}" for hour in hours]


def _count_stored_rows(
    spark: SparkSession, path: str, hours: Hours | None
) -> DataFrame:
    """Count the records parsed from the extracts per table and hour, excluding header rows."""
    schema = f"first_field string, {_PARTITION_SCHEMA}"
    lines = read_delimited(
        spark, path, schema, _hour_partition_dirs(hours), header=False
    )
    return (
        lines.withColumn("file", F.input_file_name())
        .groupBy("source_table", "hour", "file")
        .count()
        .fillna(_UNNAMED_TABLE)
        .groupBy("source_table", "hour")
        .agg(F.sum(F.col("count") - 1).alias("extracted_rows"))
    )


def _union_by_schema(sources: Sequence[DataFrame]) -> list[DataFrame]:
    """Union only sources with identical columns, so each extract keeps its table's header."""
    sources_by_columns = defaultdict(list)
    for source in sources:
        sources_by_columns[tuple(source.columns)].append(source)
    return [union_all(group) for group in sources_by_columns.values()]


def _report_pending(
    status: DataFrame,
    warehouse: Warehouse,
    hours: Hours | None,
    expected_tables: Sequence[str],
) -> None:
    """Write the pending hours to one partition per hour range, which a retry overwrites."""
    boundaries, run_id = None, "all"
    if hours is not None:
        table_names = F.explode(F.lit(list(expected_tables)).cast("array<string>"))
        tables = status.select("source_table").union(
            status.sparkSession.range(1).select(table_names)
        )
        exclusive_bounds = [
            timestamp_ntz_literal(hours.first - timedelta(hours=1)),
            timestamp_ntz_literal(hours.end),
        ]
        boundaries = tables.distinct().withColumn(
            "hour_start", F.explode(F.array(*exclusive_bounds))
        )
        run_id = f"{hours.first:%Y%m%d%H}-{hours.last:%Y%m%d%H}"
    path = f"{warehouse.findings('pending_hours')}/run={run_id}"
    pending_hours(status, boundaries).write.parquet(path, mode="overwrite")
