"""Individual pipeline stages, for tracing an unexpected value to the step that produced it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.functions.kpi import MEASURES
from towerline.jobs import link_matrix
from towerline.jobs.bandwidth import store_labelled_series, store_link_series
from towerline.operators import ledger, outliers, snapshots, timeseries
from towerline.operators.groups import GroupedRows
from towerline.plans import (
    access,
    bandwidth,
    cell_traffic,
    counters,
    database_feed,
    interfaces,
    link_series,
)
from towerline.plans.counter_deliveries import (
    LEDGER_TTL_HOURS,
    summarize_deliveries,
    feed_interval,
)
from towerline.plans.inventory import parse_objects, count_unresolved_objects
from towerline.plans.link_series import LINK_DAY_KEYS, RATE_COLUMNS, SLOT_MINUTES
from towerline.sinks.warehouse import Warehouse
from towerline.sources import counter_files
from towerline.sources.tables import read_table


def _group_by_link_day(spark: SparkSession, data_dir: str) -> GroupedRows:
    traffic = read_table(spark, data_dir, "link_traffic")
    return link_series.group_by_link_day(link_series.clean_samples(traffic), traffic)


def _select_samples(groups: GroupedRows) -> DataFrame:
    return groups.rows().select(*LINK_DAY_KEYS, "slot", *RATE_COLUMNS)


def _load_hourly_cell_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_table(spark, data_dir, "cell_kpi_history")
    return access.normalize_kpis(cell_traffic.select_hourly_rows(history))


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all samples, imputing negative and missing rates with the link's daily mean."""
    return _select_samples(
        outliers.impute_group_mean(_group_by_link_day(spark, data_dir), RATE_COLUMNS)
    )


def active_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples of interfaces, catalogued or not, whose daily mean exceeds 5 Mbit/s."""
    return _select_samples(
        link_series.filter_active_links(_group_by_link_day(spark, data_dir))
    )


def replace_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all samples, replacing rates above the link's daily upper IQR fence with its mean."""
    return _select_samples(
        outliers.replace_iqr_outliers(_group_by_link_day(spark, data_dir), RATE_COLUMNS)
    )


def resample_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interface's five-minute peak rates before any cleaning."""
    samples = link_series.select_timestamped_samples(
        read_table(spark, data_dir, "link_traffic")
    )
    return timeseries.resample_max(
        samples, LINK_DAY_KEYS, "slot", SLOT_MINUTES, RATE_COLUMNS
    )


def pivot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the cleaned series through the stored matrices, which must be lossless."""
    warehouse = Warehouse.scratch(spark)
    raw_dfs = (
        read_table(spark, data_dir, name) for name in ("link_traffic", "link_catalog")
    )
    days = link_matrix.export_matrices(
        store_link_series(*raw_dfs, warehouse), warehouse
    )
    return link_matrix.read_series(spark, warehouse, days)


def coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's daily peak across its links, a level not in the standard report."""
    raw_dfs = (
        read_table(spark, data_dir, name) for name in ("link_traffic", "link_catalog")
    )
    labelled_df = store_labelled_series(*raw_dfs, Warehouse.scratch(spark))
    company_peaks = bandwidth.build_bandwidth_report(
        labelled_df, levels={1: ("empresa",)}
    ).filter("total = 1")
    return company_peaks.select(
        "file_date", "direccion", "empresa", "capacidad", "bw_mbps"
    )


def modal_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent poll date in each daily file, to detect misnamed files."""
    samples = link_series.select_timestamped_samples(
        read_table(spark, data_dir, "link_traffic")
    )
    return timeseries.most_frequent_date(samples, ["file_date"], "slot", "fecha")


def attach_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each snapshot row with the port speed polled on the same day."""
    return interfaces.attach_capacity(
        read_table(spark, data_dir, "interface_snapshots"),
        read_table(spark, data_dir, "link_traffic"),
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exact change to an interface description, before the change feed's filters."""
    snapshots_df = read_table(spark, data_dir, "interface_snapshots")
    date_pairs = snapshots.get_consecutive_pairs(snapshots_df, "snapshot_date")
    changes = snapshots.diff_snapshots(
        snapshots_df, "snapshot_date", date_pairs, ["devif", "ifalias"]
    )
    return changes.select(
        F.col("later").alias("change_date"), "status", "devif", "ifalias"
    )


def read_counter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed counter file with its record count, or the reason it is skipped."""
    deliveries = counter_files.with_counter_file_fields(
        read_table(spark, data_dir, "landed_files")
    )
    by_file = counter_files.read_counter_files(deliveries).groupBy(
        "file_name", "landed_at", "problem"
    )
    return by_file.agg(
        F.sum(F.when(F.col("problem").isNull(), F.size("records"))).alias("records")
    )


def closed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which hours of each counter table are complete, without extracting them."""
    timestamped_df = database_feed.with_period_columns(
        read_table(spark, data_dir, "db_counters")
    )
    return database_feed.summarize_hour_status(timestamped_df)


def select_known_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row's cell id and known counters, before the tables are merged."""
    return database_feed.select_known_counters(
        read_table(spark, data_dir, "db_counters")
    )


def unplaced_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects per snapshot whose technology or site the naming rules cannot resolve."""
    objects = read_table(spark, data_dir, "network_objects")
    return count_unresolved_objects(parse_objects(objects, lower_suffix=True))


def exclude_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redeliveries that arrive after the file's first ledger entry has expired."""
    deliveries = summarize_deliveries(read_table(spark, data_dir, "counter_rows"))
    first_entries = deliveries.groupBy("file_name").agg(
        F.min("landed_at").alias("ledger_at")
    )
    ttl = feed_interval(LEDGER_TTL_HOURS)
    redeliveries = ledger.exclude_processed(
        deliveries, first_entries, "file_name", "landed_at", ttl
    )
    return redeliveries.select("file_name", "landed_at")


def rejected_counter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined quarter-hour records by day, object and rejection reason."""
    records = read_table(spark, data_dir, "counter_rows")
    rejected_df = counters.select_rejected_records(
        counters.select_feed_records(records, counters.QUARTER_HOURLY)
    )
    return rejected_df.groupBy("file_date", "object_name", "reason").agg(
        F.count("*").alias("records")
    )


def site_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access report's per-period site rollups, including days with a missing feed."""
    rollup_df = access.site_period_rollup(
        access.aggregate_period_totals(_load_hourly_cell_kpis(spark, data_dir))
    )
    return rollup_df.select(
        "file_date", "total", "site", "tech", access.TIME_COLUMN, *MEASURES
    )


def cell_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access report's daily cell rollup, including days with a missing feed."""
    return access.cell_day_rollup(_load_hourly_cell_kpis(spark, data_dir))


def busy_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the hourly feeds per day by site and network, with network users as a true peak."""
    totals = access.aggregate_period_totals(_load_hourly_cell_kpis(spark, data_dir))
    return access.busy_period_rollup(totals, sum_network_users=False)
