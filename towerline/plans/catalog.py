"""Clean, diff and reconcile the manually maintained, versioned catalog of transport links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.functions.numbers import finite_or_null
from towerline.functions.text import (
    clean_device,
    clean_port,
    link_key,
    rows_to_json,
    strip_domain,
    strip_whitespace,
)
from towerline.operators.cleaning import drop_null_rows
from towerline.operators.combine import union_tagged
from towerline.operators.snapshots import (
    change_status,
    get_consecutive_pairs,
    filter_latest_version,
    explode_snapshot_pairs,
)
from towerline.scratch import as_lookup, checkpointed
from towerline.sources.spreadsheets import CATALOG_FILE_NAME_PATTERN

# Report placeholders for a missing location or device (sic) and for any other missing label.
UNKNOWN_LABEL = "unknow"
MISSING_LABEL = "nan"

TIERS = ("instancia_0", "instancia_1", "instancia_2")
REPORT_LABELS = (
    "empresa",
    *TIERS,
    "localidad_a",
    "extremo_a",
    "pta_a",
    "descripcion",
    "localidad_b",
    "extremo_b",
)
DESCRIPTIVE_COLUMNS = (*REPORT_LABELS, "pta_b", "capacidad")


def with_catalog_version(catalog_df: DataFrame) -> DataFrame:
    """Add the ``version`` parsed from the file name, dropping rows from non-matching files."""
    version = F.regexp_extract("file_name", CATALOG_FILE_NAME_PATTERN, 1).try_cast(
        "long"
    )
    return catalog_df.withColumn("version", version).filter(version.isNotNull())


def clean_link_catalog(versioned_df: DataFrame) -> DataFrame:
    """Drop rows without a near-end device and normalise labels so that they group consistently."""
    label_exprs = {
        name: strip_whitespace(F.coalesce(name, F.lit(MISSING_LABEL)))
        for name in ("empresa", *TIERS, "descripcion")
    }
    location_exprs = {
        name: F.when(F.col(name) != MISSING_LABEL, strip_whitespace(name)).otherwise(
            UNKNOWN_LABEL
        )
        for name in ("localidad_a", "localidad_b")
    }
    endpoint_exprs = {
        "extremo_a": clean_device("extremo_a"),
        "pta_a": clean_port("pta_a"),
        "extremo_b": F.coalesce(clean_device("extremo_b"), F.lit(UNKNOWN_LABEL)),
        "pta_b": strip_whitespace("pta_b"),
    }
    return (
        drop_null_rows(versioned_df, ["extremo_a"])
        .withColumns(
            {
                **label_exprs,
                **location_exprs,
                **endpoint_exprs,
                "capacidad": finite_or_null("capacidad"),
            }
        )
        .select("version", "devif", *DESCRIPTIVE_COLUMNS)
    )


def get_latest_catalog(catalog_df: DataFrame) -> DataFrame:
    """Return the cleaned rows of the numerically highest version, keeping duplicate links."""
    return clean_link_catalog(
        filter_latest_version(with_catalog_version(catalog_df), "version")
    )


def get_link_capacities(links_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the maximum capacity per interface and combination of ``group_cols``."""
    return links_df.groupBy("devif", *group_cols).agg(
        F.max("capacidad").alias("capacidad")
    )


def keyed_catalog(links_df: DataFrame) -> DataFrame:
    """Prepare the catalog for export, adding a match key and a JSON copy of each keyed row."""
    keyed_df = links_df.select(
        *DESCRIPTIVE_COLUMNS, link_key("extremo_a", "pta_a").alias("match_key")
    )
    return keyed_df.withColumn("row_json", rows_to_json(keyed_df.columns))


def diff_catalog_versions(catalog_df: DataFrame) -> DataFrame:
    """Return the interfaces whose set of cleaned rows differs between consecutive versions."""
    versioned_df = with_catalog_version(catalog_df)
    links_df = drop_null_rows(clean_link_catalog(versioned_df), ["devif"])
    paired_df = explode_snapshot_pairs(
        links_df, "version", get_consecutive_pairs(versioned_df, "version")
    )
    row_presence_df = paired_df.groupBy(
        "later", "earlier", "devif", *DESCRIPTIVE_COLUMNS
    ).agg(
        F.max(F.when(F.col("version") == F.col("earlier"), True)).alias("old"),
        F.max(F.when(F.col("version") == F.col("later"), True)).alias("new"),
    )
    interfaces_df = row_presence_df.groupBy("later", "earlier", "devif").agg(
        F.bool_or(F.col("old").isNull() | F.col("new").isNull()).alias("differs"),
        F.max("old").alias("old"),
        F.max("new").alias("new"),
        F.max(F.when(F.col("old"), F.col("capacidad"))).alias("old_capacidad"),
        F.max(F.when(F.col("new"), F.col("capacidad"))).alias("new_capacidad"),
    )
    return interfaces_df.filter("differs").select(
        F.col("later").alias("version"),
        F.col("earlier").alias("previous_version"),
        "devif",
        change_status("old", "new").alias("status"),
        "old_capacidad",
        "new_capacidad",
    )


def reconcile_interfaces(
    links_df: DataFrame, snapshots_df: DataFrame, elements_df: DataFrame
) -> DataFrame:
    """Check each catalogued port against the latest interface snapshot and the element listing.

    If the snapshot has exactly one ID for a port and it differs from the catalog's, that ID is
    returned as ``suggested_devif``.
    """
    latest_df = filter_latest_version(snapshots_df, "snapshot_date").filter(
        F.col("devif").isNotNull()
    )
    dfs_by_origin = {
        "catalogued": links_df.select(
            link_key("extremo_a", "pta_a").alias("match_key"), "devif"
        ),
        "confirmed": latest_df.select(
            link_key(strip_domain("devname"), "ifname").alias("match_key"), "devif"
        ),
        "listed": elements_df.select(link_key("equipo", "puerta").alias("match_key")),
    }
    presence_df = checkpointed(
        union_tagged(dfs_by_origin, "origin")
        .groupBy("match_key", "devif")
        .agg(
            *(
                F.bool_or(F.col("origin") == origin).alias(origin)
                for origin in dfs_by_origin
            )
        )
    )
    ports_df = presence_df.groupBy("match_key").agg(
        F.bool_or("catalogued").alias("wanted"),
        F.count_if("confirmed").alias("candidates"),
        F.max(F.when(F.col("confirmed"), F.col("devif"))).alias("candidate"),
        F.bool_or("listed").alias("in_listing"),
    )
    is_stale = (F.col("candidates") == 1) & ~F.col("confirmed")
    return (
        presence_df.filter("catalogued")
        .join(as_lookup(ports_df.filter("wanted")), "match_key")
        .select(
            "match_key",
            "devif",
            "candidates",
            "confirmed",
            F.when(is_stale, F.col("candidate")).alias("suggested_devif"),
            "in_listing",
        )
    )
