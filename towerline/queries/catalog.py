"""Queries over the link catalog and its device graph."""

from pyspark.sql import DataFrame, SparkSession

from towerline.jobs.catalog import publish_keyed_catalog
from towerline.plans.catalog import (
    get_latest_catalog,
    reconcile_interfaces,
    diff_catalog_versions,
)
from towerline.plans.topology import Topology
from towerline.sinks.warehouse import Warehouse
from towerline.sources import listings
from towerline.sources.tables import read_table


def link_catalog_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of the link catalog with normalized labels."""
    return get_latest_catalog(read_table(spark, folder, "link_catalog"))


def keyed_link_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest catalog with a device-and-port join key, as columns and as JSON."""
    catalog = read_table(spark, folder, "link_catalog")
    return publish_keyed_catalog(catalog, Warehouse.scratch(spark))


def catalog_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the links added, removed or modified between consecutive catalog versions."""
    return diff_catalog_versions(read_table(spark, folder, "link_catalog"))


def catalog_interface_match(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the catalog with interface snapshots and the element listing to find stale IDs."""
    downloads = listings.with_listing_fields(read_table(spark, folder, "landed_files"))
    return reconcile_interfaces(
        link_catalog_clean(spark, folder),
        read_table(spark, folder, "interface_snapshots"),
        listings.extract_listing_elements(listings.read_ragged_listing(downloads)),
    )


def link_topology_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group catalog devices into connected components."""
    return Topology(link_catalog_clean(spark, folder)).components()


def device_hop_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each device's nearest core router and the hop count to it."""
    return Topology(link_catalog_clean(spark, folder)).hops_to_core()


def device_bottleneck_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bottleneck bandwidth of each non-core device's widest path to the core."""
    return Topology(link_catalog_clean(spark, folder)).bottlenecks()


def link_single_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find links that are single points of failure and count the devices each would disconnect."""
    return Topology(link_catalog_clean(spark, folder)).single_points_of_failure()
