"""Subscriber mobility between 5G cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.operators import graph
from towerline.operators.communities import detect_communities
from towerline.operators.sequences import with_previous_value
from towerline.plans.sessions import HOUR_MS, SESSION_GAP_MS, deduplicate_segments
from towerline.scratch import as_lookup, staged

MAX_ZONE_CELLS = 200
# An A -> B -> A handover is a ping-pong if the dwell time in B is below this threshold.
PING_PONG_MS = 10_000


def extract_cell_moves(records: DataFrame) -> DataFrame:
    """Count cell transitions within a segment or between segments within the session gap."""
    start = F.col("segment_start_time")
    routes = (
        deduplicate_segments(records)
        .withColumn("route", F.array_compact("nr_cells.nr_cell_label"))
        .filter(F.size("route") > 0)
        .select("imsi", start, "segment_end_time", "route")
    )
    segment_exit = F.struct("segment_end_time", F.element_at("route", -1).alias("cell"))
    with_previous = with_previous_value(
        routes, ["imsi"], "segment_start_time", F.floor(start / HOUR_MS), segment_exit
    )
    within_session_gap = F.col("previous.segment_end_time") >= start - SESSION_GAP_MS
    from_cell = F.coalesce(
        F.get("route", F.col("position") - 1),
        F.when(within_session_gap, F.col("previous.cell")),
    )
    return (
        with_previous.select("*", F.posexplode("route").alias("position", "to_cell"))
        .withColumn("from_cell", from_cell)
        .filter(F.col("from_cell") != F.col("to_cell"))
        .groupBy("from_cell", "to_cell")
        .agg(F.count("*").alias("moves"), F.count_distinct("imsi").alias("subscribers"))
    )


def ping_pongs(records: DataFrame, max_dwell_ms: int = PING_PONG_MS) -> DataFrame:
    """Count, per cell pair, handovers within a segment that reverse after a short dwell time.

    A high ``ping_pong_share`` indicates that the pair's handover margin is too small.
    """
    route = F.filter("nr_cells", lambda visit: visit["nr_cell_label"].isNotNull())
    prev_cell, next_cell = (
        F.get("route.nr_cell_label", F.col("position") + offset) for offset in (-1, 1)
    )
    is_ping_pong = (next_cell == prev_cell) & (
        F.col("visit.duration_ms") < max_dwell_ms
    )
    handovers = (
        deduplicate_segments(records)
        .select(route.alias("route"))
        .select("route", F.posexplode("route").alias("position", "visit"))
        .select(
            prev_cell.alias("from_cell"),
            F.col("visit.nr_cell_label").alias("to_cell"),
            is_ping_pong.alias("undone"),
        )
        .filter(F.col("from_cell") != F.col("to_cell"))
    )
    return (
        handovers.groupBy("from_cell", "to_cell")
        .agg(F.count("*").alias("handovers"), F.count_if("undone").alias("ping_pongs"))
        .filter(F.col("ping_pongs") > 0)
        .withColumn("ping_pong_share", F.col("ping_pongs") / F.col("handovers"))
    )


def _build_move_graph(transitions: DataFrame) -> DataFrame:
    return staged(
        transitions.selectExpr("from_cell AS src", "to_cell AS dst", "moves AS weight")
    )


def compute_mobility_rank(transitions: DataFrame) -> DataFrame:
    """Compute each cell's PageRank in the transition graph as a measure of its centrality."""
    edges = _build_move_graph(transitions)
    weighted_degrees = (
        edges.selectExpr(
            "stack(2, dst, weight, 0L, src, 0L, weight) AS (node, inward, outward)"
        )
        .groupBy("node")
        .agg(F.sum("inward").alias("moves_in"), F.sum("outward").alias("moves_out"))
    )
    return (
        graph.pagerank(edges)
        .join(weighted_degrees, "node")
        .withColumnRenamed("node", "nr_cell_label")
    )


def detect_mobility_zones(
    transitions: DataFrame, max_cells: int = MAX_ZONE_CELLS
) -> DataFrame:
    """Propose tracking areas by clustering cells so that most moves stay within a zone.

    Crossing a zone boundary triggers a tracking area update, but large zones increase paging
    load, so ``max_cells`` caps their size. Each zone is identified by one of its cells.
    ``moves_inside`` and ``moves_across`` count a cell's intra-zone and inter-zone moves in
    either direction.
    """
    edges = _build_move_graph(transitions)
    zones = as_lookup(detect_communities(edges, max_cells))
    zone_sizes = zones.groupBy(F.col("community").alias("zone")).agg(
        F.count("*").alias("zone_cells")
    )
    is_same_zone = F.col("zone") == F.col("other_zone")
    return (
        graph.symmetrize_edges(edges)
        .join(zones.toDF("dst", "other_zone"), "dst")
        .join(zones.toDF("src", "zone"), "src")
        .groupBy(F.col("src").alias("nr_cell_label"), "zone")
        .agg(
            F.sum(F.when(is_same_zone, F.col("weight")).otherwise(0)).alias(
                "moves_inside"
            ),
            F.sum(F.when(~is_same_zone, F.col("weight")).otherwise(0)).alias(
                "moves_across"
            ),
        )
        .join(zone_sizes, "zone")
        .select("nr_cell_label", "zone", "zone_cells", "moves_inside", "moves_across")
    )
