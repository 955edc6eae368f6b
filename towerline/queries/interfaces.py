"""Queries over router interfaces, their snapshots and the element listing."""

from pyspark.sql import DataFrame, SparkSession

from towerline.jobs import interfaces as jobs
from towerline.jobs.listings import publish_element_listing
from towerline.plans.interfaces import traffic_with_last_description
from towerline.sinks.targets import WRITE_BATCH_SIZE, ParquetTarget
from towerline.sinks.warehouse import Warehouse
from towerline.sources.tables import read_table


def link_samples_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed, keyed traffic samples for the monitored links into a table and return them."""
    warehouse = Warehouse.scratch(spark)
    target = ParquetTarget(warehouse.table("link_samples"), batch_rows=WRITE_BATCH_SIZE)
    return jobs.load_link_samples(
        read_table(spark, data_dir, "link_traffic"), target, warehouse
    )


def interface_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monitored interface additions, removals and description changes between snapshots."""
    snapshots_df = read_table(spark, data_dir, "interface_snapshots")
    traffic_df = read_table(spark, data_dir, "link_traffic")
    return jobs.publish_interface_changes(
        snapshots_df, traffic_df, Warehouse.scratch(spark)
    )


def interface_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 interface history, with one validity interval per description version."""
    history = jobs.InterfaceHistory(spark, Warehouse.scratch(spark))
    history.merge(read_table(spark, data_dir, "interface_snapshots"))
    return history.read()


def traffic_snapshot_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each interface's daily traffic to its latest description before that day."""
    return traffic_with_last_description(
        read_table(spark, data_dir, "link_traffic"),
        read_table(spark, data_dir, "interface_snapshots"),
    )


def element_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices and ports from all downloaded element listings."""
    landed_files_df = read_table(spark, data_dir, "landed_files")
    return publish_element_listing(landed_files_df, Warehouse.scratch(spark))
