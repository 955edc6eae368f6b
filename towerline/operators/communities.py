"""Agglomerative community detection on a weighted graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerline.operators.combine import top_n_per_group, union_all
from towerline.operators.graph import symmetrize_edges
from towerline.scratch import as_lookup, staged


def detect_communities(edges: DataFrame, max_size: int) -> DataFrame:
    """Assign each node a ``community``, keeping most undirected ``weight`` within communities.

    Every node starts as a singleton. Communities merge while the weight between them exceeds the
    null-model expectation, which increases modularity, up to a limit of ``max_size`` nodes. Each
    community is identified by one of its nodes.
    """
    directed_edges = symmetrize_edges(edges)
    total_weight = directed_edges.agg(F.sum("weight").cast("double")).first()[0]
    nodes = directed_edges.select("src").distinct()
    assignments = nodes.selectExpr("src AS node", "src AS community")
    # A community's self-loop stores its internal weight and its size.
    community_edges = union_all(
        [
            directed_edges,
            nodes.selectExpr("src", "src AS dst", "0 AS weight", "1 AS size"),
        ]
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("weight", "size")]
    while True:
        community_edges = staged(community_edges.groupBy("src", "dst").agg(*agg_exprs))
        best_partners = staged(
            _find_best_partners(community_edges, total_weight, max_size)
        )
        if best_partners.isEmpty():
            return assignments
        merges = as_lookup(_select_merges(best_partners, total_weight, max_size))
        assignments = _apply_merges(assignments, "community", merges)
        community_edges = _apply_merges(
            _apply_merges(community_edges, "src", merges), "dst", merges
        )


def _find_best_partners(
    edges: DataFrame, total_weight: float | None, max_size: int
) -> DataFrame:
    """Return each community's eligible edge with the highest normalised excess weight."""
    community_stats = as_lookup(
        edges.groupBy("src").agg(
            F.sum("weight").alias("degree"), F.sum("size").alias("size")
        )
    )
    expected_weight = (
        F.col("degree").cast("double") * F.col("other_degree") / total_weight
    )
    candidates = (
        edges.drop("size")
        .filter(F.col("src") != F.col("dst"))
        .join(community_stats, "src")
        .join(community_stats.toDF("dst", "other_degree", "other_size"), "dst")
        .withColumn(
            "excess", (F.col("weight") - expected_weight) / F.sqrt(expected_weight)
        )
        .filter(
            (F.col("excess") > 0) & (F.col("size") + F.col("other_size") <= max_size)
        )
    )
    # The sort key is symmetric, so the globally best edge is always selected by both endpoints.
    endpoints = [F.least("src", "dst"), F.greatest("src", "dst")]
    order_by = [F.desc("excess"), F.xxhash64(*endpoints), *endpoints]
    return top_n_per_group(candidates, ["src"], order_by, 1, "place").drop("place")


def _select_merges(
    best_partners: DataFrame, total_weight: float, max_size: int
) -> DataFrame:
    """Map each merging community to its ``leader``.

    Mutual best partners merge. Communities whose best partner is in such a pair join it too, if
    their edge exceeds the weight expected for the pair and the result stays within ``max_size``.
    """
    partner_structs = best_partners.select(F.struct("*"))
    candidates = (
        best_partners.join(
            partner_structs.toDF("next"), F.col("next.src") == F.col("dst")
        )
        .join(partner_structs.toDF("answer"), F.col("answer.src") == F.col("next.dst"))
        .filter(F.col("answer.dst") == F.col("dst"))
    )
    is_mutual = F.col("next.dst") == F.col("src")
    pair_degree = F.col("next.degree") + F.col("next.other_degree")
    eligible = candidates.filter(
        is_mutual | (F.col("weight") > F.col("degree") / total_weight * pair_degree)
    )
    with_leader = eligible.withColumn("leader", F.least("next.src", "next.dst"))
    order_by = [is_mutual.desc(), F.desc("excess"), "src"]
    cumulative_size = F.sum("size").over(Window.partitionBy("leader").orderBy("place"))
    ranked = top_n_per_group(
        with_leader, ["leader"], order_by, max_size, "place"
    ).withColumn("grown", cumulative_size)
    return ranked.filter(F.col("grown") <= max_size).select("src", "leader")


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)
