"""Inventory of radio controllers, stations and cells, built from daily object table snapshots."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.functions.naming import (
    CELL_PATH_KEYS,
    classify_tech,
    has_any_key,
    parse_dn,
    extract_site_code,
)
from towerline.operators.cleaning import drop_null_rows, exclude_matching
from towerline.operators.combine import keep_first
from towerline.operators.costly import with_pushdown_barrier, spread
from towerline.operators.snapshots import (
    change_status,
    get_consecutive_pairs,
    explode_snapshot_pairs,
)

# Sites whose cells are excluded from the KPI reports.
UNREPORTED_SITES = "^730"
MAX_TABLE_WIDTH = 20_000

INVENTORY_COLUMNS = (
    "inventory_date",
    "co_gid",
    "co_dn",
    "co_name",
    "components",
    "tech",
    "site",
)


def parse_objects(objects: DataFrame, lower_suffix: bool) -> DataFrame:
    """Parse named objects into a ``path`` map, plus ``tech`` and ``site`` where derivable."""
    parsed_objects = (
        spread(drop_null_rows(objects, ["co_dn", "co_name"]))
        .withColumn("path", parse_dn("co_dn"))
        .withColumns(
            {
                "tech": classify_tech("path"),
                "site": extract_site_code("co_name", lower_suffix),
            }
        )
    )
    return with_pushdown_barrier(parsed_objects, "path", "tech", "site")


def count_unresolved_objects(parsed_objects: DataFrame) -> DataFrame:
    """Count the named objects in each snapshot and those missing a technology or site."""
    return parsed_objects.groupBy("snapshot_date").agg(
        F.count("*").alias("objects"),
        F.count_if(F.col("tech").isNull()).alias("without_tech"),
        F.count_if(F.col("site").isNull()).alias("without_site"),
    )


def object_inventory(parsed_objects: DataFrame) -> DataFrame:
    """Return objects that have a technology and a site, effective the day after their snapshot."""
    key_value_pairs = F.transform(
        F.sort_array(F.map_entries("path")),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    return (
        drop_null_rows(parsed_objects, ["tech", "site"])
        .withColumn("inventory_date", F.date_add("snapshot_date", 1))
        .withColumn("components", F.array_join(key_value_pairs, "/"))
        .select(*INVENTORY_COLUMNS, "path")
    )


def collect_path_keys(inventory: DataFrame) -> list[str]:
    """Return the sorted distinct path keys, raising if there are more than ``MAX_TABLE_WIDTH``."""
    keys = (
        inventory.select(F.explode(F.map_keys("path")))
        .distinct()
        .take(MAX_TABLE_WIDTH + 1)
    )
    if len(keys) > MAX_TABLE_WIDTH:
        raise ValueError(
            f"the paths have more than {MAX_TABLE_WIDTH} keys; the extract is garbled"
        )
    return sorted(key for (key,) in keys)


def path_column_name(key: str) -> str:
    """Return ``key`` as a column name, or ``key_<hex>`` if it could collide with another column."""
    is_safe_name = re.fullmatch("[A-Z][A-Z0-9_]*", key) and not key.startswith("KEY_")
    return (
        key
        if is_safe_name and key.lower() not in INVENTORY_COLUMNS
        else f"key_{key.encode().hex()}"
    )


def flatten_path_map(inventory: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten the ``path`` map into one column per key."""
    path = F.col("path")
    return inventory.select(
        *INVENTORY_COLUMNS, *(path[key].alias(path_column_name(key)) for key in keys)
    )


def build_cell_lookup(objects: DataFrame) -> DataFrame:
    """Build the daily lookup from cell ID to name, site and technology.

    Duplicate IDs are resolved by keeping the row with the lowest ``db_instance``.
    """
    candidate_cells = drop_null_rows(objects, ["co_gid"]).filter(
        F.col("co_dn").rlike("|".join(CELL_PATH_KEYS))
    )
    cells = parse_objects(candidate_cells, lower_suffix=False).filter(
        has_any_key("path", CELL_PATH_KEYS) & F.col("tech").isNotNull()
    )
    reported_cells = exclude_matching(cells, {"site": UNREPORTED_SITES})
    deduplicated = keep_first(
        reported_cells, ["snapshot_date", "co_gid"], ["db_instance", "co_name", "co_dn"]
    )
    return deduplicated.select(
        "snapshot_date",
        "co_gid",
        "site",
        F.col("co_name").alias("cell"),
        "tech",
        "co_dn",
    )


def detect_inventory_changes(objects: DataFrame) -> DataFrame:
    """Detect objects that were added, removed, renamed or moved between consecutive snapshots."""
    deduplicated = keep_first(
        drop_null_rows(objects, ["co_gid"]),
        ["snapshot_date", "co_gid"],
        ["db_instance", "co_name", "co_dn"],
    )
    paired = explode_snapshot_pairs(
        deduplicated, "snapshot_date", get_consecutive_pairs(objects, "snapshot_date")
    )
    state = F.struct("co_name", "co_dn")
    compared = paired.groupBy("later", "earlier", "co_gid").agg(
        F.max(F.when(F.col("snapshot_date") == F.col("earlier"), state)).alias("old"),
        F.max(F.when(F.col("snapshot_date") == F.col("later"), state)).alias("new"),
    )
    return compared.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.col("later").alias("change_date"),
        F.col("earlier").alias("previous_date"),
        "co_gid",
        change_status("old", "new").alias("status"),
        F.col("old.co_name").alias("old_name"),
        F.col("old.co_dn").alias("old_dn"),
        F.col("new.co_name").alias("new_name"),
        F.col("new.co_dn").alias("new_dn"),
    )
