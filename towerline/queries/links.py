"""Link traffic queries for bandwidth reporting and capacity planning."""

from pyspark.sql import DataFrame, SparkSession

from towerline.jobs import bandwidth, link_matrix
from towerline.models.link_anomalies import detect_link_anomalies
from towerline.plans import link_faults, link_load
from towerline.plans.catalog import get_latest_catalog
from towerline.plans.link_series import build_activity_audit, series_v2
from towerline.sinks.warehouse import Warehouse
from towerline.sources.tables import read_table, stream_table
from towerline.streaming import links as streams


def _read_polls_and_catalog(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the traffic polls and all versions of the link catalog."""
    return read_table(spark, folder, "link_traffic"), read_table(
        spark, folder, "link_catalog"
    )


def _load_polls_and_links(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    traffic, catalog = _read_polls_and_catalog(spark, folder)
    return traffic, get_latest_catalog(catalog)


def _load_series_and_links(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    traffic, links = _load_polls_and_links(spark, folder)
    return series_v2(traffic, links), links


def bandwidth_daily_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily coincident peak bandwidth and capacity per link and at 17 rollup levels."""
    return bandwidth.report_daily_bandwidth(
        *_read_polls_and_catalog(spark, folder), Warehouse.scratch(spark), "v2"
    )


def bandwidth_daily_v3(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily bandwidth for enabled, named interfaces using exact poll timestamps."""
    return bandwidth.report_daily_bandwidth(
        *_read_polls_and_catalog(spark, folder), Warehouse.scratch(spark), "v3"
    )


def bandwidth_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and store the daily series, then build the weekly bandwidth report from them."""
    warehouse = Warehouse.scratch(spark)
    bandwidth.store_labelled_series(
        *_read_polls_and_catalog(spark, folder), warehouse, "v3"
    )
    return bandwidth.report_weekly_bandwidth(spark, warehouse)


def link_series_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Build five-minute series for active catalogued links, imputing invalid values and outliers."""
    return bandwidth.store_link_series(
        *_read_polls_and_catalog(spark, folder), Warehouse.scratch(spark), "v2"
    )


def link_series_v3(spark: SparkSession, folder: str) -> DataFrame:
    """Build series at poll timestamps for enabled, active catalogued links, replacing outliers."""
    return bandwidth.store_link_series(
        *_read_polls_and_catalog(spark, folder), Warehouse.scratch(spark), "v3"
    )


def link_matrix_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each day's link-by-time matrix and read it back by its timestamp-named columns."""
    warehouse = Warehouse.scratch(spark)
    series = bandwidth.store_link_series(
        *_read_polls_and_catalog(spark, folder), warehouse, "v2"
    )
    days = link_matrix.export_matrices(series, warehouse)
    return link_matrix.read_day_vectors(spark, warehouse, days)


def link_activity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit which polled interfaces the bandwidth report includes and how many values it imputes."""
    return build_activity_audit(*_load_polls_and_links(spark, folder))


def link_utilization_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each active link's daily peak and mean load as fractions of its capacity."""
    return link_load.daily_utilization(*_load_series_and_links(spark, folder))


def tier_weekly_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly utilization per network tier, counting each link's capacity once."""
    return link_load.weekly_tier_utilization(*_load_series_and_links(spark, folder))


def link_congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find sustained periods in which a link's utilization is at least 80%."""
    return link_load.congestion_episodes(*_load_series_and_links(spark, folder))


def peak_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each top-level tier's daily peak time and its top five contributing links."""
    return link_load.top_contributors(*_load_series_and_links(spark, folder))


def parallel_link_failover(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether parallel links could carry their combined daily peak if the largest failed."""
    traffic, links = _load_polls_and_links(spark, folder)
    return link_load.failover_headroom(
        series_v2(traffic, link_load.find_parallel_links(links)), links
    )


def link_capacity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a trend to each link's daily peaks and estimate the days until it reaches capacity."""
    return link_load.capacity_trend(*_load_series_and_links(spark, folder))


def link_percentile_95(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each interface's exact monthly 95th-percentile rate."""
    return link_load.compute_monthly_p95(read_table(spark, folder, "link_traffic"))


def approx_link_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each interface's median, 95th and 99th percentile rates over its full history."""
    return link_load.estimate_percentiles(read_table(spark, folder, "link_traffic"))


def link_availability_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each interface's daily availability and polling gaps."""
    return link_faults.compute_daily_availability(
        read_table(spark, folder, "link_traffic")
    )


def device_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group port outages into one incident per router and contiguous time interval."""
    return link_faults.detect_device_incidents(
        read_table(spark, folder, "link_traffic")
    )


def link_capacity_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find links whose catalogued capacity differs from their reported port speed."""
    return link_faults.find_capacity_mismatches(*_load_polls_and_links(spark, folder))


def link_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Detect anomalous link rates and classify them as surges, drops, reroutes or polling faults."""
    return detect_link_anomalies(*_load_polls_and_links(spark, folder))


def stream_link_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all polls into the table of five-minute peak rates and return its final state."""
    polls = stream_table(spark, folder, "link_traffic")
    return streams.maintain_link_peaks(polls, Warehouse.scratch(spark))


def stream_tier_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a streaming table of each top-level tier's daily coincident peak."""
    polls = stream_table(spark, folder, "link_traffic")
    links = get_latest_catalog(read_table(spark, folder, "link_catalog"))
    return streams.maintain_tier_peaks(polls, links, Warehouse.scratch(spark))


def stream_link_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an event each time an interface goes down or comes back up."""
    polls = stream_table(spark, folder, "link_traffic")
    return streams.emit_status_changes(polls, Warehouse.scratch(spark))
