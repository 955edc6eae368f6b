"""Jobs that build the daily access report from both vendors' feeds."""

import logging
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.days import Days
from towerline.jobs.counters import KPI_TABLES, store_kpis
from towerline.jobs.database import (
    DATABASE_KPI_TABLE,
    merge_closed_hours,
    store_database_kpis,
)
from towerline.operators.cleaning import filter_equals
from towerline.operators.combine import union_all, union_tagged
from towerline.operators.periods import (
    collect_distinct_periods,
    filter_period,
    filter_dates,
)
from towerline.plans.access import (
    CELL_DAY,
    DATABASE_FEED,
    HOURLY_FILE_FEED,
    QUARTER_FILE_FEED,
    access_report,
    upsample_to_quarter_hours,
)
from towerline.plans.counters import HOURLY, QUARTER_HOURLY
from towerline.schemas import TABLE_SCHEMAS
from towerline.scratch import run_concurrently, staged, staging_scope
from towerline.sinks.partitioned import write_parquet, write_summary_extract
from towerline.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

FILE_FEEDS = {HOURLY: HOURLY_FILE_FEED, QUARTER_HOURLY: QUARTER_FILE_FEED}
REPORT_TABLES = {HOURLY: "access_report_hourly", QUARTER_HOURLY: "access_report_15min"}
EXTRACT_ORDER = ("total", "site", "tech", "cell")
# Maps report columns to the headers that downstream consumers expect.
EXTRACT_HEADERS = {
    "site": "SITE",
    "cell": "CELL",
    "tech": "TECH",
    "period": "PERIOD_START_TIME",
    "vol": "VOL",
    "ccusers": "CCUSERS",
    "thrput": "THRPUT",
    "user_thrput": "USER_THRPUT",
    "total": "TOTAL",
}

_GAP_SCHEMA = pa.schema([("file_date", pa.date32()), ("missing_feed", pa.string())])


def split_history_feeds(
    history: DataFrame, period_minutes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``cell_kpi_history`` into the ``period_minutes`` file feed and the database feed."""
    file_kpis = filter_equals(history, feed=FILE_FEEDS[period_minutes])
    return file_kpis, filter_equals(history, feed=DATABASE_FEED)


def read_stored_feeds(
    spark: SparkSession,
    warehouse: Warehouse,
    period_minutes: int,
    days: Days | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read the file feed and database feed KPI tables from the warehouse."""
    file_kpis, database_kpis = (
        warehouse.load(
            spark, table_name, TABLE_SCHEMAS["cell_kpi_history"], "file_date", days
        )
        for table_name in (KPI_TABLES[period_minutes], DATABASE_KPI_TABLE)
    )
    return file_kpis, database_kpis


@staging_scope()
def publish_access_report(
    file_kpis: DataFrame,
    database_kpis: DataFrame,
    warehouse: Warehouse,
    period_minutes: int = HOURLY,
    days: Days | None = None,
) -> DataFrame:
    """Write the access report, plus a human-readable extract of its daily aggregation levels.

    ``file_kpis`` must be the file feed for ``period_minutes``. A day with a missing feed would
    cover only part of the network, so it is skipped and recorded in the findings. Any existing
    report for that day is preserved.
    """
    table_name = REPORT_TABLES[period_minutes]
    complete_days, gaps = _check_feed_completeness(
        {"file": file_kpis, "database": database_kpis}, days
    )
    file_kpis = filter_dates(file_kpis, "file_date", complete_days)
    database_kpis = filter_dates(database_kpis, "file_date", complete_days)
    if period_minutes == QUARTER_HOURLY:
        database_kpis = staged(upsample_to_quarter_hours(database_kpis))

    def write_report() -> DataFrame:
        kpis = union_all([file_kpis, database_kpis])
        report = access_report(kpis, sum_network_users=period_minutes == HOURLY)
        stored = warehouse.store(report, table_name, "file_date", complete_days)
        daily = stored.filter(F.col("total") >= CELL_DAY)
        path = warehouse.extract(table_name)
        write_summary_extract(
            daily, path, "file_date", EXTRACT_ORDER, EXTRACT_HEADERS, complete_days
        )
        return stored

    def write_gaps() -> None:
        gaps_df = file_kpis.sparkSession.createDataFrame(
            pa.Table.from_pylist(gaps, _GAP_SCHEMA)
        )
        write_parquet(
            gaps_df,
            warehouse.findings(f"{table_name}_gaps"),
            "file_date",
            complete_days,
        )

    return run_concurrently(file_kpis.sparkSession, write_report, write_gaps)[0]


def _check_feed_completeness(
    feeds: dict[str, DataFrame], days: Days | None
) -> tuple[list[date], list[dict]]:
    """Return the days present in every feed, and one record per missing (day, feed) pair."""
    dates = union_tagged(
        {name: feed.select("file_date") for name, feed in feeds.items()}, "feed"
    )
    dates_in_range = filter_period(dates, "file_date", days)
    present_pairs = set(
        collect_distinct_periods(dates_in_range, F.struct("file_date", "feed"))
    )
    expected_days = sorted(days or {day for day, _ in present_pairs})
    gaps = [
        {"file_date": day, "missing_feed": feed}
        for day in expected_days
        for feed in feeds
        if (day, feed) not in present_pairs
    ]
    incomplete_days = sorted({gap["file_date"] for gap in gaps})
    if incomplete_days:
        log.warning(
            "not reported for want of a feed: %s", ", ".join(map(str, incomplete_days))
        )
    return [day for day in expected_days if day not in incomplete_days], gaps


def report_from_counters(
    records: DataFrame,
    counters: DataFrame,
    objects: DataFrame,
    warehouse: Warehouse,
    days: Days | None = None,
) -> DataFrame:
    """Write both hourly feeds' KPIs from raw counters, then build the report from those tables.

    Each step overwrites its own date partitions, so an interrupted run is safe to retry.
    """

    def write_database_kpis() -> DataFrame:
        merged = merge_closed_hours(counters, days, warehouse=warehouse)
        return store_database_kpis(merged, objects, warehouse, days)

    file_kpis, database_kpis = run_concurrently(
        records.sparkSession,
        lambda: store_kpis(records, warehouse, HOURLY, days),
        write_database_kpis,
    )
    return publish_access_report(file_kpis, database_kpis, warehouse, HOURLY, days)
