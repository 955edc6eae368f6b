"""Jobs that build the cleaned link series and the daily and weekly bandwidth reports."""

from pyspark.sql import DataFrame, SparkSession

from towerline import filesystem
from towerline.days import Days
from towerline.errors import MissingInputError
from towerline.functions.times import week_start
from towerline.jobs.catalog import require_catalog
from towerline.operators.periods import collect_distinct_periods, filter_period
from towerline.plans.bandwidth import (
    LABELLED_SERIES,
    STRIP_SLOTS,
    attach_catalog,
    build_bandwidth_report,
)
from towerline.plans.catalog import TIERS, get_latest_catalog
from towerline.plans.link_series import (
    series_v2,
    series_v3,
    select_invalid_time_samples,
)
from towerline.scratch import run_concurrently, staging_scope
from towerline.sinks.partitioned import (
    OwnedPartitions,
    write_parquet,
    write_summary_extract,
)
from towerline.sinks.warehouse import Warehouse

CLEANING_RULES = {"v2": series_v2, "v3": series_v3}
# Only the v2 rules align polls to a fixed time grid.
SLOTS_PER_STRIP = {"v2": STRIP_SLOTS, "v3": 1}

EXTRACT_ORDER = ("empresa", *TIERS, "localidad_a", "extremo_a", "total")
# Maps report columns to the headers that downstream consumers expect.
EXTRACT_HEADERS = {
    "total": "Total",
    "empresa": "Empresa",
    "instancia_0": "Instancia 0",
    "instancia_1": "Instancia 1",
    "instancia_2": "Instancia 2",
    "localidad_a": "Localidad A",
    "extremo_a": "Extremo A",
    "pta_a": "Pta A",
    "descripcion": "Descripcion",
    "fecha": "Fecha",
    "localidad_b": "Localidad B",
    "extremo_b": "Extremo B",
    "direccion": "Direccion",
    "capacidad": "Capacidad",
    "bw_mbps": "BW [Mbps]",
}


@staging_scope()
def store_link_series(
    traffic: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    rules_version: str = "v2",
    days: Days | None = None,
) -> DataFrame:
    """Clean the traffic for ``days`` and write it to ``link_series_<rules_version>``."""
    traffic_in_range = filter_period(traffic, "file_date", days)
    series = CLEANING_RULES[rules_version](
        traffic_in_range, get_latest_catalog(catalog)
    )
    owned_partitions = days or collect_distinct_periods(traffic, "file_date")
    return warehouse.store(
        series,
        f"link_series_{rules_version}",
        "file_date",
        owned_partitions,
        bulky=True,
    )


@staging_scope()
def store_labelled_series(
    traffic: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    rules_version: str = "v2",
    days: Days | None = None,
) -> DataFrame:
    """Write the cleaned series for ``days`` with the latest catalog labels, as report input.

    Fails before writing anything if the catalog or a requested day is missing.
    """
    links = require_catalog(catalog)
    traffic_in_range = filter_period(traffic, "file_date", days)
    available_days = collect_distinct_periods(traffic_in_range, "file_date")
    if missing_days := sorted(set(days or ()) - set(available_days)):
        raise MissingInputError(
            f"no link traffic for {', '.join(map(str, missing_days))}"
        )

    def write_series() -> DataFrame:
        series = CLEANING_RULES[rules_version](traffic_in_range, links)
        labelled = attach_catalog(
            series, links, available_days, SLOTS_PER_STRIP[rules_version]
        )
        table_name = f"labelled_series_{rules_version}"
        return warehouse.store(
            labelled, table_name, "file_date", available_days, bulky=True
        )

    def quarantine_invalid_samples() -> None:
        path = warehouse.quarantine(f"untimed_samples_{rules_version}")
        write_parquet(
            select_invalid_time_samples(traffic_in_range),
            path,
            "file_date",
            available_days,
        )

    return run_concurrently(
        traffic.sparkSession, write_series, quarantine_invalid_samples
    )[0]


def report_daily_bandwidth(
    traffic: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    rules_version: str = "v2",
    days: Days | None = None,
) -> DataFrame:
    """Write the labelled series and the ``bandwidth_daily_<rules_version>`` report for ``days``."""
    labelled = store_labelled_series(traffic, catalog, warehouse, rules_version, days)
    report = build_bandwidth_report(labelled, width=SLOTS_PER_STRIP[rules_version])
    return _publish_report(
        report, warehouse, f"bandwidth_daily_{rules_version}", "file_date", days
    )


def report_weekly_bandwidth(
    spark: SparkSession, warehouse: Warehouse, days: Days | None = None
) -> DataFrame:
    """Write the report for each full week that overlaps ``days``, from the stored v3 series."""
    weeks = None if days is None else days.whole_weeks()
    table_name = "labelled_series_v3"
    if not filesystem.exists(spark, warehouse.table(table_name)):
        raise MissingInputError(f"no daily series under {warehouse.table(table_name)}")
    daily = warehouse.load(spark, table_name, LABELLED_SERIES, "file_date", weeks)
    labelled = daily.withColumn("week_start", week_start("file_date"))
    week_starts = None if weeks is None else weeks.mondays()
    report = build_bandwidth_report(labelled, "week_start", width=SLOTS_PER_STRIP["v3"])
    return _publish_report(
        report, warehouse, "bandwidth_weekly", "week_start", week_starts
    )


def _publish_report(
    report: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    partition_col: str,
    owned_partitions: OwnedPartitions,
) -> DataFrame:
    report = warehouse.store(report, table_name, partition_col, owned_partitions)
    path = warehouse.extract(table_name)
    write_summary_extract(
        report, path, partition_col, EXTRACT_ORDER, EXTRACT_HEADERS, owned_partitions
    )
    return report
