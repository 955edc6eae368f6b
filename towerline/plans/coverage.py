"""5G coverage from geolocated sessions: signal per tile, coverage holes and overshooting cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline.functions.geography import great_circle_m, nearest_place
from towerline.functions.naming import extract_site_prefix
from towerline.functions.numbers import finite_or_null
from towerline.operators.cleaning import drop_null_rows
from towerline.operators.combine import restrict_to_keys
from towerline.operators.graph import connected_components
from towerline.operators.groups import GroupedRows, Quantiles
from towerline.operators.rollup import aggregate_grouping_sets
from towerline.plans.session_usage import (
    TILE_KEYS,
    TILES_PER_DEGREE,
    first_cell_field,
    label_with_max_weight,
    map_tile_struct,
)
from towerline.plans.sessions import deduplicate_segments
from towerline.scratch import as_lookup, checkpointed

HOLE_TILES_PER_DEGREE = 500
WEAK_DBM = -100
OVERSHOOT_M = 100
REACH_SHARE = 0.95

# Adjacency is symmetric, so only four of a tile's eight neighbours need an offset.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def select_geolocated_segments(
    records_df: DataFrame, tiles_per_degree: int = TILES_PER_DEGREE
) -> DataFrame:
    """Select segments with plausible coordinates, with their tile and first cell's label and RSRP."""
    return (
        deduplicate_segments(records_df)
        .withColumn("tile", map_tile_struct(tiles_per_degree))
        .filter(F.col("tile").isNotNull())
        .select(
            "tile.*",
            "longitude",
            "latitude",
            "imsi",
            first_cell_field("nr_cell_label").alias("label"),
            finite_or_null(first_cell_field("median_average_rsrp")).alias("rsrp"),
        )
    )


def build_coverage_tiles(records_df: DataFrame) -> DataFrame:
    """Compute median RSRP and the dominant cell per map tile, using each segment's first cell."""
    return _aggregate_tiles(select_geolocated_segments(records_df))


def coverage_holes(records_df: DataFrame, threshold_dbm: float = WEAK_DBM) -> DataFrame:
    """Find connected areas of small tiles with weak median RSRP, each identified by its first tile."""
    geolocated_df = drop_null_rows(
        select_geolocated_segments(records_df, HOLE_TILES_PER_DEGREE), ["rsrp"]
    )
    segments_df = checkpointed(geolocated_df.drop("longitude", "latitude"))
    medians_df = GroupedRows.split(segments_df, TILE_KEYS).summarise(
        median=Quantiles("rsrp", (0.5,))
    )
    weak_tiles_df = checkpointed(
        medians_df.filter(F.col("median")[0] < threshold_dbm).select(*TILE_KEYS)
    )

    def tile_struct(dx: int = 0, dy: int = 0) -> Column:
        x, y = map(F.col, TILE_KEYS)
        return F.struct((x + dx).alias("tile_x"), (y + dy).alias("tile_y"))

    neighbour = F.explode(
        F.array(*(tile_struct(*offset) for offset in _NEIGHBOUR_OFFSETS))
    )
    candidate_edges_df = weak_tiles_df.select(
        tile_struct().alias("src"), neighbour.alias("dst")
    )
    edges_df = restrict_to_keys(
        candidate_edges_df, weak_tiles_df.select(tile_struct().alias("dst")), ["dst"]
    )
    components_df = as_lookup(
        connected_components(
            weak_tiles_df.select(tile_struct().alias("node")), edges_df
        )
    )
    hole_segments_df = (
        segments_df.withColumn("node", tile_struct())
        .drop(*TILE_KEYS)
        .join(components_df, "node")
    )
    hole_sizes_df = (
        components_df.select("component.*")
        .groupBy(*TILE_KEYS)
        .agg(F.count("*").alias("tiles"))
    )
    return hole_sizes_df.join(
        _aggregate_tiles(hole_segments_df.select("*", "component.*")), list(TILE_KEYS)
    )


def cell_overshoot(records_df: DataFrame, margin_m: float = OVERSHOOT_M) -> DataFrame:
    """Compute each cell's range and count its segments more than ``margin_m`` closer to another site.

    A site's location is estimated as the median position of its segments.
    """
    geolocated_df = select_geolocated_segments(records_df).select(
        "label", "longitude", "latitude"
    )
    with_site_df = drop_null_rows(
        geolocated_df.withColumn("site", extract_site_prefix("label")), ["site"]
    )
    segments_df = checkpointed(with_site_df)
    coord_aggs = {
        f"site_{axis}": Quantiles(axis, (0.5,)) for axis in ("longitude", "latitude")
    }
    medians_df = GroupedRows.split(segments_df, ["site"]).summarise(**coord_aggs)
    sites_df = as_lookup(
        medians_df.select("site", *(F.col(axis)[0].alias(axis) for axis in coord_aggs))
    )

    # Site IDs have five digits, so there are at most 100,000 and they fit in each task's memory.
    sites_table = sites_df.toArrow().sort_by("site")
    position = F.col("longitude"), F.col("latitude")
    serving_distance_m = great_circle_m(position, tuple(map(F.col, coord_aggs)))
    nearest_distance_m = great_circle_m(
        position, (F.col("nearest.longitude"), F.col("nearest.latitude"))
    )
    closer_site = F.when(
        serving_distance_m - nearest_distance_m > margin_m, F.col("nearest.name")
    )
    distances_df = checkpointed(
        segments_df.join(sites_df, "site")
        .withColumn("nearest", nearest_place(position, sites_table))
        .select(
            "label",
            "site",
            serving_distance_m.alias("own_m"),
            closer_site.alias("invaded"),
        )
    )
    cells_df = GroupedRows.split(distances_df, ["label", "site"]).summarise(
        segments=F.count("*"),
        reach_m=Quantiles("own_m", (REACH_SHARE,)),
        overshooting=F.count("invaded"),
    )
    overshoots_by_cell = (
        distances_df.groupBy("label", "invaded").count().groupBy("label")
    )
    return (
        cells_df.join(
            overshoots_by_cell.agg(
                label_with_max_weight("invaded", "count").alias("invaded_site")
            ),
            "label",
        )
        .join(sites_df, "site")
        .withColumns({"nr_cell_label": F.col("label"), "reach_m": F.col("reach_m")[0]})
        .select(
            "nr_cell_label", *sites_df.columns, *cells_df.columns[2:], "invaded_site"
        )
    )


def _aggregate_tiles(segments_df: DataFrame) -> DataFrame:
    tile_segments_df = checkpointed(
        segments_df.select(*TILE_KEYS, "imsi", "label", "rsrp")
    )
    signal_df = GroupedRows.split(tile_segments_df, TILE_KEYS).summarise(
        segments=F.count("*"), median=Quantiles("rsrp", (0.5,))
    )
    # Grouping sets count each tile's subscribers and its segments per cell in a single pass.
    counts_df = aggregate_grouping_sets(
        tile_segments_df,
        TILE_KEYS,
        {False: ["imsi"], True: ["label"]},
        "per_cell",
        [F.count("*").alias("seen")],
    )
    usage_df = counts_df.groupBy(*TILE_KEYS).agg(
        F.count("imsi").alias("subscribers"),
        label_with_max_weight("label", "seen").alias("main_cell"),
    )
    return signal_df.join(usage_df, list(TILE_KEYS)).select(
        *TILE_KEYS,
        "segments",
        "subscribers",
        F.col("median")[0].alias("median_rsrp"),
        "main_cell",
    )
