"""Daily jobs that compute cell KPIs for the database feed from counter tables or their extracts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.days import Days, Hours
from towerline.functions.times import as_date
from towerline.jobs.extraction import read_counter_extracts
from towerline.operators.periods import collect_distinct_periods, filter_period
from towerline.plans.database_feed import (
    CELL_ID_COLUMNS,
    capacity_review,
    database_kpis,
    find_populated_tables,
    filter_hours_with_lookahead,
    merge_counter_tables,
)
from towerline.plans.inventory import build_cell_lookup
from towerline.schemas import KNOWN_COUNTERS
from towerline.sinks.targets import ParquetTarget
from towerline.sinks.warehouse import Warehouse

DATABASE_KPI_TABLE = "cell_kpi_db"

_POPULATED_TABLES_SCHEMA = "source_table string, listed string"


def merge_closed_hours(
    counters: DataFrame,
    days: Days | None = None,
    counter_names: Sequence[str] = KNOWN_COUNTERS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Merge the counter tables' closed hours for ``days`` into one wide row per cell and period.

    Tables that have never populated any of ``counter_names``, on any day, are ignored. If given,
    ``warehouse`` caches the populated table names so later runs need not scan their history.
    """
    rows = filter_hours_with_lookahead(counters, days and Hours.of_days(days))

    def read_history(tables: list[str]) -> DataFrame:
        return counters.filter(F.col("source_table").isin(tables))

    tables = _find_populated_tables(
        rows, days and read_history, counter_names, warehouse
    )
    return merge_counter_tables(rows, tables, counter_names)


def merge_extracts(
    spark: SparkSession,
    warehouse: Warehouse,
    days: Days | None = None,
    counter_names: Sequence[str] = KNOWN_COUNTERS,
) -> DataFrame:
    """Like ``merge_closed_hours``, but read the CSV extracts, which contain only closed hours."""
    columns = ("period_start_time", *CELL_ID_COLUMNS, *counter_names)
    rows = read_counter_extracts(
        spark, warehouse, columns, days and Hours.of_days(days)
    )

    def read_history(tables: list[str]) -> DataFrame:
        return read_counter_extracts(spark, warehouse, counter_names, tables=tables)

    tables = _find_populated_tables(
        rows, days and read_history, counter_names, warehouse
    )
    return merge_counter_tables(rows, tables, counter_names, already_closed=True)


def _find_populated_tables(
    rows: DataFrame,
    read_history: Callable[[list[str]], DataFrame] | None,
    counter_names: Sequence[str],
    warehouse: Warehouse | None,
) -> list[str]:
    """Return tables that populate any of the counters. Only unconfirmed ones get a history scan."""
    spark = rows.sparkSession
    cache_key = ",".join(sorted(counter_names))
    cache = warehouse and ParquetTarget(warehouse.table("filled_counter_tables"))

    def collect_table_names(df: DataFrame) -> set[str]:
        return set(collect_distinct_periods(df, "source_table"))

    cached_tables = set()
    if cache and cache.exists(spark):
        cached_tables = collect_table_names(
            cache.read(spark, _POPULATED_TABLES_SCHEMA).filter(
                F.col("listed") == cache_key
            )
        )
    populated = cached_tables | collect_table_names(
        find_populated_tables(rows, counter_names)
    )
    if read_history and (unconfirmed := collect_table_names(rows) - populated):
        populated |= collect_table_names(
            find_populated_tables(read_history(sorted(unconfirmed)), counter_names)
        )
    if cache and (new_tables := sorted(populated - cached_tables)):
        columns = F.explode(F.lit(new_tables)).alias("source_table"), F.lit(
            cache_key
        ).alias("listed")
        cache.append(spark.range(1).select(*columns))
    return sorted(populated)


def store_merged_counters(
    merged: DataFrame, warehouse: Warehouse, days: Days | None = None
) -> DataFrame:
    """Write the merged counters for ``days``, partitioned by period date."""
    with_date = merged.withColumn("period_date", as_date("period_start_time"))
    return warehouse.store(with_date, "merged_counters", "period_date", days).drop(
        "period_date"
    )


def store_database_kpis(
    merged: DataFrame,
    objects: DataFrame,
    warehouse: Warehouse,
    days: Days | None = None,
) -> DataFrame:
    """Write the 3G and 4G cell KPIs for ``days``, looking up cell names in the object table."""
    cells = build_cell_lookup(filter_period(objects, "snapshot_date", days))
    return warehouse.store(
        database_kpis(merged, cells), DATABASE_KPI_TABLE, "file_date", days
    )


def store_capacity_review(
    merged: DataFrame,
    objects: DataFrame,
    warehouse: Warehouse,
    days: Days | None = None,
) -> DataFrame:
    """Write which 4G cells were congested on ``days`` and whether their site can offload them."""
    cells = build_cell_lookup(filter_period(objects, "snapshot_date", days))
    review = capacity_review(merged, cells)
    return warehouse.store(review, "cell_capacity_review", "file_date", days)
