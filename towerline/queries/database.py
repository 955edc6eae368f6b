"""Queries over the management databases' object and counter tables."""

from pyspark.sql import DataFrame, SparkSession

from towerline.jobs import database as database_jobs
from towerline.jobs import inventory as inventory_jobs
from towerline.jobs.extraction import extract_counter_hours
from towerline.plans import database_feed, inventory
from towerline.sinks.warehouse import Warehouse
from towerline.sources.tables import read_table


def _load_merged_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return database_jobs.merge_closed_hours(read_table(spark, data_dir, "db_counters"))


def object_inventory_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily inventory of network objects with path components, technology and site."""
    objects_df = read_table(spark, data_dir, "network_objects")
    inventory_df = inventory_jobs.publish_object_inventory(
        [objects_df], Warehouse.scratch(spark)
    )
    return inventory_df.select(*inventory.INVENTORY_COLUMNS)


def cell_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily lookup table from cell ID to name, site and technology."""
    objects_df = read_table(spark, data_dir, "network_objects")
    return inventory_jobs.store_cell_inventory(objects_df, Warehouse.scratch(spark))


def object_inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect objects added, removed, renamed or moved between consecutive snapshots."""
    return inventory.detect_inventory_changes(
        read_table(spark, data_dir, "network_objects")
    )


def db_counter_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the closed status and extracted row count for each counter table and hour."""
    counters_df = read_table(spark, data_dir, "db_counters")
    return extract_counter_hours([counters_df], Warehouse.scratch(spark))


def db_counter_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the counter tables into one wide row per cell and period."""
    return database_jobs.store_merged_counters(
        _load_merged_counters(spark, data_dir), Warehouse.scratch(spark)
    )


def cell_kpi_db(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly KPIs for the database feed's 3G and 4G cells."""
    merged_df = _load_merged_counters(spark, data_dir)
    objects_df = read_table(spark, data_dir, "network_objects")
    return database_jobs.store_database_kpis(
        merged_df, objects_df, Warehouse.scratch(spark)
    )


def cell_kpi_db_from_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the database feed's KPIs from staged CSV extracts, as in production."""
    warehouse = Warehouse.scratch(spark)
    objects_df = read_table(spark, data_dir, "network_objects")
    inventory_jobs.extract_snapshots(
        [objects_df], warehouse, inventory_jobs.OBJECT_EXTRACTS
    )
    extract_counter_hours([read_table(spark, data_dir, "db_counters")], warehouse)
    extracted_objects_df = inventory_jobs.read_object_extracts(spark, warehouse)
    merged_df = database_jobs.merge_extracts(spark, warehouse)
    return database_jobs.store_database_kpis(merged_df, extracted_objects_df, warehouse)


def cell_capacity_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each 4G cell's daily radio load and whether to rebalance or expand its site."""
    merged_df = _load_merged_counters(spark, data_dir)
    objects_df = read_table(spark, data_dir, "network_objects")
    return database_jobs.store_capacity_review(
        merged_df, objects_df, Warehouse.scratch(spark)
    )


def db_unmatched_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells whose counters are dropped by the inventory join, and cells with no counters."""
    merged_df = _load_merged_counters(spark, data_dir)
    objects_df = read_table(spark, data_dir, "network_objects")
    return database_feed.find_unmatched_cells(
        merged_df, inventory.build_cell_lookup(objects_df), objects_df
    )


def object_tree_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily volume and busy-hour throughput to each base station and controller."""
    merged_df = _load_merged_counters(spark, data_dir)
    cell_lookup_df = inventory.build_cell_lookup(
        read_table(spark, data_dir, "network_objects")
    )
    return database_feed.rollup_hierarchy_traffic(merged_df, cell_lookup_df)
