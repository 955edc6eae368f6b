"""Export each day's cleaned traffic as a wide link-by-time matrix for spreadsheet users."""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline import filesystem
from towerline.days import Days
from towerline.operators.combine import union_all
from towerline.operators.periods import collect_distinct_periods, filter_dates
from towerline.operators.timeseries import (
    MINUTES_PER_DAY,
    columns_to_array,
    pivot_time,
    get_time_columns,
    unpivot_time,
)
from towerline.plans.link_series import SERIES_KEYS, SLOT_MINUTES
from towerline.scratch import run_concurrently
from towerline.sinks.warehouse import Warehouse
from towerline.sources.tables import create_empty_df

_KEY_SCHEMA = "file_date date, devif bigint, direccion string"
_SERIES_SCHEMA = f"{_KEY_SCHEMA}, slot timestamp_ntz, mbps double"
_VECTOR_SCHEMA = f"{_KEY_SCHEMA}, mbps_by_slot array<double>, filled_slots int, other_slots int, peak_mbps double"


def _partition_path(warehouse: Warehouse, day: date) -> str:
    return f"{warehouse.table('link_matrix')}/file_date={day}"


def export_matrices(
    series: DataFrame, warehouse: Warehouse, days: Days | None = None
) -> list[date]:
    """Pivot a stored series into one matrix per day, with a column per slot. Return the days written.

    Every day in ``days`` gets a partition, which is empty if the day has no rows. Without ``days``,
    the series is treated as the full history and every existing partition is overwritten.
    """

    def export_day(day: date) -> None:
        day_df = filter_dates(series, "file_date", [day])
        slots = collect_distinct_periods(day_df, "slot")
        matrix = pivot_time(day_df, ["devif", "direccion"], "slot", "mbps", slots)
        matrix.write.parquet(_partition_path(warehouse, day), mode="overwrite")

    spark = series.sparkSession
    target_days = days or {
        *collect_distinct_periods(series, "file_date"),
        *_list_stored_days(spark, warehouse),
    }
    run_concurrently(spark, *(partial(export_day, day) for day in target_days))
    return sorted(target_days)


def _list_stored_days(spark: SparkSession, warehouse: Warehouse) -> list[date]:
    names = filesystem.list_names(spark, warehouse.table("link_matrix"))
    return [date.fromisoformat(name.partition("=")[2]) for name in names if "=" in name]


def _read_matrices(
    spark: SparkSession, warehouse: Warehouse, days: Iterable[date]
) -> dict[date, DataFrame]:
    """Read each day with its own schema. Merging schemas would add every day's columns to each row."""

    def read_day(day: date) -> tuple[date, DataFrame]:
        return day, spark.read.parquet(_partition_path(warehouse, day)).withColumn(
            "file_date", F.lit(day)
        )

    return dict(run_concurrently(spark, *(partial(read_day, day) for day in days)))


def read_series(
    spark: SparkSession, warehouse: Warehouse, days: Iterable[date]
) -> DataFrame:
    """Read the matrices for ``days`` and unpivot them back into a long-format series."""
    matrices = _read_matrices(spark, warehouse, days).values()
    unpivoted_dfs = [unpivot_time(matrix, "slot", "mbps") for matrix in matrices]
    return union_all([create_empty_df(spark, _SERIES_SCHEMA), *unpivoted_dfs])


def read_day_vectors(
    spark: SparkSession, warehouse: Warehouse, days: Iterable[date]
) -> DataFrame:
    """Read the matrices into a common schema, with all slots of each row's own day in one array."""
    matrices = _read_matrices(spark, warehouse, days)
    vectors = [_to_day_vectors(matrix, day) for day, matrix in matrices.items()]
    return union_all([create_empty_df(spark, _VECTOR_SCHEMA), *vectors])


def _to_day_vectors(matrix: DataFrame, day: date) -> DataFrame:
    day_start = datetime.combine(day, time.min)
    day_slots = [
        str(day_start + timedelta(minutes=m))
        for m in range(0, MINUTES_PER_DAY, SLOT_MINUTES)
    ]
    stored_slots = set(get_time_columns(matrix))
    return matrix.select(
        *SERIES_KEYS,
        columns_to_array(
            [slot if slot in stored_slots else None for slot in day_slots]
        ).alias("mbps_by_slot"),
        columns_to_array(sorted(stored_slots - set(day_slots))).alias("other_days"),
    ).select(
        *SERIES_KEYS,
        "mbps_by_slot",
        F.size(F.array_compact("mbps_by_slot")).alias("filled_slots"),
        F.size(F.array_compact("other_days")).alias("other_slots"),
        F.array_max(F.concat("mbps_by_slot", "other_days")).alias("peak_mbps"),
    )
