"""Graph algorithms implemented as iterative joins and aggregations on edges (``src``, ``dst``).

No task loads a whole graph or component. Each algorithm runs to convergence, regardless of path
length, and truncates its lineage with a reliable checkpoint every few steps.
"""

import operator
from collections.abc import Callable, Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline.operators.combine import restrict_to_keys, union_all
from towerline.operators.groups import make_skew_joiner
from towerline.scratch import as_lookup, checkpoint_and_measure, staged

STEPS_PER_PASS = 5
PASSES_BEFORE_SHORTCUTS = 4
# Path doubling never terminates on a pure cycle; this many doublings cover any realistic one.
MAX_DOUBLINGS = 32

CombineFunction = Callable[[Column, Column], Column]


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges."""
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reversed_edge)), *attribute_cols
    )


def _self_loops(*node_dfs: DataFrame) -> DataFrame:
    """Return a self-loop per node, which carries its value forward without a second join."""
    nodes = union_all(df.toDF("src") for df in node_dfs).distinct()
    return nodes.withColumn("dst", F.col("src"))


def propagate_min_labels(
    labels: DataFrame, edges: DataFrame, extend: CombineFunction, link: CombineFunction
) -> DataFrame:
    """Return the minimum ``label`` propagated over any path to each reachable ``node``.

    ``edges`` must hold each pair of distinct neighbours once per direction, with a ``weight``.
    ``extend(label, weight)`` returns the label after traversing an edge, and ``link(first, second)``
    the combined weight of two consecutive edges. If convergence is slow, shortcut edges of doubling
    length are added along chains and cycles, so the pass count is logarithmic in their length.
    """
    labels = labels.withColumn("changed", F.lit(True))
    all_edges = union_all(
        [edges, _self_loops(labels.select("node"), edges.select("src"))]
    )
    join_edges = make_skew_joiner(all_edges, "src")
    is_self_loop = F.col("src") == F.col("dst")
    min_label = F.min(
        F.when(is_self_loop, F.col("label")).otherwise(
            extend(F.col("label"), F.col("weight"))
        )
    )
    agg_exprs = [
        min_label.alias("label"),
        (~min_label.eqNullSafe(F.min(F.when(is_self_loop, F.col("label"))))).alias(
            "changed"
        ),
    ]
    shortcut_batches = _build_shortcut_edges(edges, link)
    for pass_index in count():
        if (
            pass_index >= PASSES_BEFORE_SHORTCUTS
            and (shortcuts := next(shortcut_batches, None)) is not None
        ):
            all_edges = union_all([all_edges, shortcuts])
            join_edges = make_skew_joiner(all_edges, "src")
        for _ in range(STEPS_PER_PASS):
            messages = join_edges(labels.withColumnRenamed("node", "src")).filter(
                F.col("changed") | is_self_loop
            )
            labels = messages.groupBy(F.col("dst").alias("node")).agg(*agg_exprs)
        labels, metrics = checkpoint_and_measure(labels, changed=F.count_if("changed"))
        if not metrics["changed"]:
            break
    return labels.drop("changed")


def _select_nodes_by_degree(
    edges: DataFrame, wanted: Callable[[Column], Column]
) -> DataFrame:
    return as_lookup(
        edges.groupBy("src").count().filter(wanted(F.col("count"))).select("src")
    )


def _build_shortcut_edges(
    edges: DataFrame, link: CombineFunction
) -> Iterator[DataFrame]:
    """Yield shortcut edges spanning 2, 4, 8, ... hops through degree-2 nodes, ignoring leaves."""
    non_leaf_nodes = _select_nodes_by_degree(edges, lambda degree: degree > 1).toDF(
        "dst"
    )
    pruned_edges = restrict_to_keys(edges, non_leaf_nodes, ["dst"])
    chain_edges = restrict_to_keys(
        pruned_edges,
        _select_nodes_by_degree(pruned_edges, lambda degree: degree == 2),
        ["src"],
    )
    walks = chain_edges.selectExpr(
        "src", "dst AS second", "src AS before_last", "dst", "weight"
    )
    join_condition = (F.col("dst") == F.col("next.src")) & (
        F.col("before_last") != F.col("next.second")
    )
    weight = link(F.col("weight"), F.col("next.weight")).alias("weight")
    for _ in range(MAX_DOUBLINGS):
        doubled = walks.join(walks.select(F.struct("*").alias("next")), join_condition)
        walks = staged(
            doubled.select("src", "second", "next.before_last", "next.dst", weight)
        )
        if walks.isEmpty():
            return
        yield walks.filter(F.col("src") != F.col("dst")).select("src", "dst", "weight")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID over undirected paths."""
    labels = propagate_min_labels(
        nodes.select("node", F.col("node").alias("label")),
        symmetrize_edges(edges.select("src", "dst", F.lit(0).alias("weight"))),
        extend=lambda label, _: label,
        link=operator.add,
    )
    return labels.withColumnRenamed("label", "component")


def nearest_source(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``node``'s nearest ``source`` by ``hops``, breaking ties by lowest ID."""

    def make_label(hops: Column, source: Column) -> Column:
        return F.struct(hops.alias("hops"), source.alias("source"))

    labels = propagate_min_labels(
        sources.select("node", make_label(F.lit(0), F.col("node")).alias("label")),
        symmetrize_edges(edges.select("src", "dst", F.lit(1).alias("weight"))),
        extend=lambda label, hops: make_label(label["hops"] + hops, label["source"]),
        link=operator.add,
    )
    return labels.select("node", "label.*")


def widest_paths(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the maximum ``width`` of any path from each reachable ``node`` to a source.

    A path's width is that of its bottleneck edge. Widths are negated so that the minimum label
    corresponds to the widest path.
    """
    labels = propagate_min_labels(
        sources.select("node", F.lit(float("-inf")).alias("label")),
        symmetrize_edges(edges.select("src", "dst", (-F.col("width")).alias("weight"))),
        extend=F.greatest,
        link=F.greatest,
    )
    return labels.select("node", (-F.col("label")).alias("width"))


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Build a BFS forest: each non-isolated ``node``, its ``root`` and ``parent`` (null at roots)."""

    def make_label(root: Column, depth: Column, parent: Column) -> Column:
        return F.struct(
            root.alias("root"), depth.alias("depth"), parent.alias("parent")
        )

    def make_weight(hops: Column, via: Column) -> Column:
        return F.struct(hops.alias("hops"), via.alias("via"))

    directed_edges = symmetrize_edges(edges.select("src", "dst"))
    initial_label = make_label(
        F.col("src"), F.lit(0), F.when(F.lit(False), F.col("src"))
    )
    labels = propagate_min_labels(
        directed_edges.select(
            F.col("src").alias("node"), initial_label.alias("label")
        ).distinct(),
        directed_edges.withColumn("weight", make_weight(F.lit(1), F.col("src"))),
        extend=lambda label, weight: make_label(
            label["root"], label["depth"] + weight["hops"], weight["via"]
        ),
        link=lambda first, second: make_weight(
            first["hops"] + second["hops"], second["via"]
        ),
    )
    return labels.select("node", "label.root", "label.parent")


def aggregate_subtrees(
    tree: DataFrame, **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Aggregate the given columns over each ``node`` and all its descendants.

    Uses pointer jumping: after pass k, a node has aggregated 2**k levels and points to its
    ancestor 2**k levels up.
    """
    state = tree.select("node", F.col("parent").alias("ancestor"), *agg_funcs)
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    while not (state := staged(state)).filter(F.col("ancestor").isNotNull()).isEmpty():
        next_ancestors = state.select(
            F.col("node").alias("ancestor"), F.col("ancestor").alias("further")
        )
        active_nodes = state.dropna(subset=["ancestor"])
        jumps = active_nodes.join(next_ancestors, "ancestor").select("node", "further")
        contributions = active_nodes.select(F.col("ancestor").alias("node"), *agg_funcs)
        state = (
            union_all([state.drop("ancestor"), jumps, contributions])
            .groupBy("node")
            .agg(F.max("further").alias("ancestor"), *agg_exprs)
        )
    return state.drop("ancestor")


def find_bridges(edges: DataFrame) -> DataFrame:
    """Return the edges (``src`` < ``dst``, each pair once) whose removal splits their component.

    ``cut_off`` is the number of nodes on the smaller side. Each edge assigns a 128-bit fingerprint
    to both endpoints. XORing over a subtree of a spanning tree cancels internal edges and leaves
    only those that cross the cut, so the subtree's parent edge is a bridge if the result equals its
    fingerprint (Pritchard and Thurimella, 2011). The collision probability is 1 in 2**128.
    """

    def fingerprint(src_col: str, dst_col: str) -> dict[str, Column]:
        digest = F.md5(
            F.to_json(F.array(F.least(src_col, dst_col), F.greatest(src_col, dst_col)))
        )
        return {
            half: F.conv(F.substring(digest, start, 16), 16, -10).cast("long")
            for half, start in (("high", 1), ("low", 17))
        }

    forest = spanning_forest(edges)
    node_fingerprints = (
        symmetrize_edges(edges.select("src", "dst"))
        .groupBy(F.col("src").alias("node"))
        .agg(
            *(
                F.bit_xor(bits).alias(half)
                for half, bits in fingerprint("src", "dst").items()
            )
        )
    )
    tree = forest.join(node_fingerprints, "node").withColumn(
        "size", F.lit(1).cast("long")
    )
    subtrees = forest.join(
        aggregate_subtrees(tree, size=F.sum, high=F.bit_xor, low=F.bit_xor), "node"
    )
    component_sizes = subtrees.filter(F.col("parent").isNull()).select(
        "root", F.col("size").alias("whole")
    )
    parent_fingerprint = fingerprint("node", "parent")
    is_bridge = (F.col("high") == parent_fingerprint["high"]) & (
        F.col("low") == parent_fingerprint["low"]
    )
    return (
        subtrees.filter(F.col("parent").isNotNull() & is_bridge)
        .join(as_lookup(component_sizes), "root")
        .select(
            F.least("node", "parent").alias("src"),
            F.greatest("node", "parent").alias("dst"),
            F.least("size", F.col("whole") - F.col("size")).alias("cut_off"),
        )
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank on edges without self-loops, each ``score`` within ``tolerance``.

    Uniformly redistributing the rank of dangling nodes only scales the solution, so it is skipped
    and the scores are normalised once at the end. If no value changes by more than
    ``e * (1 - damping)`` in a step, every value is within relative error ``e`` of its limit.
    """
    out_weights = as_lookup(edges.groupBy("src").agg(F.sum("weight").alias("outgoing")))
    transitions = edges.join(out_weights, "src").selectExpr(
        "src", "dst", "weight / outgoing AS share"
    )
    self_loops = _self_loops(edges.select("src"), edges.select("dst"))
    join_edges = make_skew_joiner(union_all([transitions, self_loops]), "src")
    is_self_loop = F.col("share").isNull()
    incoming_rank = F.coalesce(F.sum(F.col("value") * F.col("share")), F.lit(0.0))
    new_rank = 1 - damping + damping * incoming_rank
    agg_exprs = [
        new_rank.alias("value"),
        F.abs(new_rank - F.max(F.when(is_self_loop, F.col("value")))).alias("moved"),
    ]
    ranks = self_loops.select("src", F.lit(1.0).alias("value"))
    while True:
        for _ in range(2 * STEPS_PER_PASS):
            ranks = join_edges(ranks).groupBy(F.col("dst").alias("src")).agg(*agg_exprs)
        ranks, metrics = checkpoint_and_measure(
            ranks, moved=F.max("moved"), sum=F.sum("value")
        )
        if (metrics["moved"] or 0) <= tolerance / 3 * (1 - damping):
            score = F.col("value") / F.lit(metrics["sum"])
            return ranks.select(F.col("src").alias("node"), score.alias("score"))
