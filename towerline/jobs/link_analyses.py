"""Capacity planning analyses that reuse the stored link series instead of re-cleaning raw polls."""

from pyspark.sql import DataFrame

from towerline.days import Days
from towerline.errors import MissingInputError
from towerline.jobs.catalog import require_catalog
from towerline.plans import link_load
from towerline.scratch import staging_scope
from towerline.sinks.partitioned import write_for_date_range
from towerline.sinks.warehouse import Warehouse

STORED_SERIES_SCHEMA = (
    "file_date date, devif bigint, direccion string, slot timestamp_ntz, mbps double"
)
ANALYSES = {
    "link_utilization_daily": link_load.daily_utilization,
    "tier_weekly_utilization": link_load.weekly_tier_utilization,
    "link_congestion_episodes": link_load.congestion_episodes,
    "peak_contributors": link_load.top_contributors,
    "parallel_link_failover": link_load.failover_headroom,
    "link_capacity_trend": link_load.capacity_trend,
}


@staging_scope()
def analyse_stored_series(
    analysis_name: str,
    catalog: DataFrame,
    warehouse: Warehouse,
    days: Days | None = None,
) -> DataFrame:
    """Run one of ``ANALYSES`` on the ``store_link_series`` output for ``days`` and write the result.

    Partitions outside ``days`` are pruned before file listing. Episodes, weeks and trends span
    multiple days, so results are stored per date range, and rerunning a range overwrites them.
    """
    spark = catalog.sparkSession
    links = require_catalog(catalog)
    series = warehouse.load(
        spark, "link_series_v2", STORED_SERIES_SCHEMA, "file_date", days
    )
    if not series.inputFiles():
        raise MissingInputError("no link series is stored for these days")
    return write_for_date_range(
        ANALYSES[analysis_name](series, links), warehouse.table(analysis_name), days
    )
