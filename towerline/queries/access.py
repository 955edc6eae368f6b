"""Cell KPI queries for access reports and radio planning."""

from pyspark.sql import DataFrame, SparkSession

from towerline.jobs.access import (
    split_history_feeds,
    publish_access_report,
    report_from_counters,
)
from towerline.models import cell_anomalies, forecast, profiles
from towerline.operators.cleaning import filter_equals
from towerline.plans import access, cell_traffic
from towerline.plans.access import DATABASE_FEED, HOURLY_FILE_FEED
from towerline.plans.counters import HOURLY, QUARTER_HOURLY
from towerline.sinks.warehouse import Warehouse
from towerline.sources.tables import read_table


def _read_kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_kpi_history")


def _read_feed_kpis(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return filter_equals(_read_kpi_history(spark, folder), feed=feed)


def access_report_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up hourly cell KPIs from both feeds to eight levels, from cell to network."""
    file_kpis, database_kpis = split_history_feeds(
        _read_kpi_history(spark, folder), HOURLY
    )
    return publish_access_report(
        file_kpis, database_kpis, Warehouse.scratch(spark), HOURLY
    )


def access_report_15min(spark: SparkSession, folder: str) -> DataFrame:
    """Build the access report at 15-minute granularity."""
    file_kpis, database_kpis = split_history_feeds(
        _read_kpi_history(spark, folder), QUARTER_HOURLY
    )
    return publish_access_report(
        file_kpis, database_kpis, Warehouse.scratch(spark), QUARTER_HOURLY
    )


def access_report_from_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cell KPIs from both raw counter feeds and build the hourly access report."""
    return report_from_counters(
        read_table(spark, folder, "counter_rows"),
        read_table(spark, folder, "db_counters"),
        read_table(spark, folder, "network_objects"),
        Warehouse.scratch(spark),
    )


def cell_kpi_upsample(spark: SparkSession, folder: str) -> DataFrame:
    """Upsample the database feed to 15-minute intervals using forward fill."""
    return access.upsample_to_quarter_hours(
        _read_feed_kpis(spark, folder, DATABASE_FEED)
    )


def cell_kpi_quarter_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the database feed into 15-minute intervals, preserving total volume."""
    return access.split_into_quarter_hours(
        _read_feed_kpis(spark, folder, DATABASE_FEED)
    )


def cell_throughput_masked(spark: SparkSession, folder: str) -> DataFrame:
    """Null out throughput above each cell's daily 90th percentile in the hourly file feed."""
    return cell_traffic.mask_throughput(
        _read_feed_kpis(spark, folder, HOURLY_FILE_FEED)
    )


def site_busy_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's daily busy hour and its share of that day's traffic."""
    return cell_traffic.find_site_busy_hours(_read_kpi_history(spark, folder))


def top_loaded_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 cells by traffic volume per day and technology."""
    return cell_traffic.top_cells_by_volume(_read_kpi_history(spark, folder))


def sleeping_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals in which a cell keeps reporting but carries no traffic."""
    return cell_traffic.find_sleeping_intervals(_read_kpi_history(spark, folder))


def sleeping_cell_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the volume lost during zero-traffic hours, per cell and day."""
    return cell_traffic.estimate_silent_cell_losses(_read_kpi_history(spark, folder))


def site_weekly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each site's daily traffic week over week and with its trailing 7-day mean."""
    return cell_traffic.compute_weekly_growth(_read_kpi_history(spark, folder))


def site_traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the latest day's hourly site volumes from earlier days, alongside the actuals."""
    return forecast.backtest(
        cell_traffic.aggregate_site_hours(_read_kpi_history(spark, folder))
    )


def cell_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cells by their daily traffic profile."""
    return profiles.cluster_cells(_read_kpi_history(spark, folder))


def cell_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect hourly volumes that deviate sharply from the baseline for the cell, hour and day type."""
    return cell_anomalies.cell_volume_anomalies(_read_kpi_history(spark, folder))
