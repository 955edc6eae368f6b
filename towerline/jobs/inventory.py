"""Jobs that build the daily inventories of radio network objects and cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.days import Days
from towerline.errors import MissingInputError
from towerline.operators.combine import union_all
from towerline.operators.periods import collect_distinct_periods, filter_period
from towerline.plans import inventory
from towerline.scratch import run_concurrently, staged, staging_scope
from towerline.sinks.partitioned import write_delimited, write_parquet
from towerline.sinks.warehouse import Warehouse
from towerline.sources.deliveries import read_partitioned_files
from towerline.sources.packed_csv import read_extracts
from towerline.sources.tables import get_partition_folders

OBJECT_EXTRACTS = "network_objects"


def extract_snapshots(
    sources: Sequence[DataFrame],
    warehouse: Warehouse,
    name: str,
    days: Days | None = None,
) -> DataFrame:
    """Union a table's snapshots from all database instances and write them as gzip CSV.

    Every source must be non-empty and have rows for each requested ``snapshot_date``: a database
    that is being restored returns an empty table, which must not overwrite a valid extract.
    """
    sources_in_range = [
        filter_period(source, "snapshot_date", days) for source in sources
    ]
    for source_number, source in enumerate(sources_in_range, start=1):
        available_days = set(collect_distinct_periods(source, "snapshot_date"))
        if not available_days or not available_days.issuperset(days or ()):
            raise MissingInputError(
                f"source {source_number} gave an empty extract of {name}"
            )
    snapshots = union_all(sources_in_range)
    write_delimited(snapshots, warehouse.extract(name), ["snapshot_date"])
    return snapshots


def read_object_extracts(
    spark: SparkSession, warehouse: Warehouse, days: Days | None = None
) -> DataFrame:
    """Read the stored object table extracts in the ``network_objects`` feed schema."""
    path = warehouse.extract(OBJECT_EXTRACTS)
    partition_dirs = get_partition_folders("snapshot_date", days)
    files = read_partitioned_files(spark, path, "snapshot_date date", partition_dirs)
    columns = ("co_gid", "db_instance", "co_dn", "co_name")
    objects = read_extracts(files, columns).drop("path")
    return objects.withColumns(
        {
            "co_gid": F.col("co_gid").cast("long"),
            "db_instance": F.col("db_instance").cast("int"),
        }
    )


@staging_scope()
def publish_object_inventory(
    sources: Sequence[DataFrame], warehouse: Warehouse, days: Days | None = None
) -> DataFrame:
    """Extract the object snapshots for ``days`` and write each as the next day's inventory.

    Objects without a technology or site are excluded, and their counts recorded in the findings.
    """
    objects = extract_snapshots(sources, warehouse, OBJECT_EXTRACTS, days)
    parsed = staged(inventory.parse_objects(objects, lower_suffix=True))

    def write_inventory() -> DataFrame:
        resolved = inventory.object_inventory(parsed)
        flattened = inventory.flatten_path_map(
            resolved, inventory.collect_path_keys(resolved)
        )
        owned_partitions = None if days is None else days.shifted(1)
        return warehouse.store(
            flattened, "object_inventory", "inventory_date", owned_partitions
        )

    def write_unresolved_counts() -> None:
        path = warehouse.findings("unplaced_objects")
        write_parquet(
            inventory.count_unresolved_objects(parsed), path, "snapshot_date", days
        )

    return run_concurrently(
        objects.sparkSession, write_inventory, write_unresolved_counts
    )[0]


def store_cell_inventory(
    objects: DataFrame, warehouse: Warehouse, days: Days | None = None
) -> DataFrame:
    """Write the lookup table from cell ID to name, site and technology for ``days``."""
    cells = inventory.build_cell_lookup(filter_period(objects, "snapshot_date", days))
    return warehouse.store(cells, "cell_inventory", "snapshot_date", days)
