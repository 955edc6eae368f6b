"""Test graph algorithms on topologies that a fixed iteration count cannot handle."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.building import make_arrow_table, make_df
from tests.comparing import assert_matches_sql, assert_same_rows, sorted_rows, run_sql
from towerline.operators import graph
from towerline.operators.communities import detect_communities
from towerline.plans.catalog import get_latest_catalog
from towerline.plans.topology import Topology
from towerline.queries import catalog_sql, sessions, sessions_sql


def test_nearest_source_converges_in_few_iterations_on_long_chain(spark, monkeypatch):
    checkpoint_calls = []
    original_checkpoint = graph.checkpoint_and_measure
    monkeypatch.setattr(
        graph,
        "checkpoint_and_measure",
        lambda *a, **k: checkpoint_calls.append(1) or original_checkpoint(*a, **k),
    )
    length = 2000
    leaf_edges = [(n, -n) for n in range(1, length)]
    edges = make_df(spark, "src int, dst int", [*pairwise(range(length)), *leaf_edges])
    nearest = graph.nearest_source(make_df(spark, "node int", [(0,)]), edges)
    expected = [(n, n, 0) for n in range(length)] + [
        (leaf, n + 1, 0) for n, leaf in leaf_edges
    ]
    assert_same_rows(nearest, expected)
    assert len(checkpoint_calls) <= 16


@pytest.mark.parametrize(
    ("question", "sql"),
    [
        (Topology.bottlenecks, catalog_sql.DEVICE_BOTTLENECK_CAPACITY),
        (Topology.single_points_of_failure, catalog_sql.LINK_SINGLE_FAILURES),
    ],
    ids=["bottlenecks", "failures"],
)
def test_topology_queries_match_sql_on_long_rings_and_chains(spark, question, sql):
    rng = random.Random(3)
    names = [f"r{n}" for n in rng.sample(range(100), 100)]
    ring = [*names[:40], names[0]]
    tail = names[39:90]
    disconnected = names[90:]
    edges = [
        *pairwise(ring),
        *pairwise(tail),
        *pairwise(disconnected),
        (names[61], names[60]),
    ]
    rows = [
        {
            "file_name": "network_headers_v1.csv",
            "instancia_0": "ACCESO" if devif != 20 else "TRONCAL",
            "extremo_a": src,
            "extremo_b": dst,
            "capacidad": float(rng.randrange(100, 999)),
            "devif": devif,
        }
        for devif, (src, dst) in enumerate(edges)
    ]
    actual = question(
        Topology(get_latest_catalog(make_df(spark, "link_catalog", rows)))
    )
    assert_matches_sql(actual, sql, link_catalog=make_arrow_table("link_catalog", rows))


def test_mobility_rank_matches_exact_pagerank(spark, awkward):
    transitions = sorted_rows(run_sql(sessions_sql.CELL_TRANSITIONS, awkward))
    cells = sorted({cell for row in transitions for cell in row[:2]})
    transition_counts = np.zeros((len(cells), len(cells)))
    for src, dst, count, _ in transitions:
        transition_counts[cells.index(src), cells.index(dst)] = count
    actual = (
        sessions.cell_mobility_rank(spark, awkward)
        .toPandas()
        .set_index("nr_cell_label")
    )
    assert sorted(actual.index) == cells
    np.testing.assert_allclose(
        actual.score[cells], exact_pagerank(transition_counts), rtol=1e-3
    )
    np.testing.assert_array_equal(actual.moves_in[cells], transition_counts.sum(axis=0))
    np.testing.assert_array_equal(
        actual.moves_out[cells], transition_counts.sum(axis=1)
    )


def test_dangling_nodes_distribute_score_uniformly(spark):
    weights = np.array([[0, 3, 1, 0], [0, 0, 2, 5], [0, 0, 0, 0], [0, 0, 0, 0]])
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in np.argwhere(weights)]
    scores = sorted_rows(
        graph.pagerank(make_df(spark, "src int, dst int, weight int", edges))
    )
    np.testing.assert_allclose(
        [score for _, score in scores], exact_pagerank(weights), rtol=1e-3
    )


def exact_pagerank(weights: np.ndarray) -> np.ndarray:
    n_nodes = len(weights)
    weights = weights + (weights.sum(axis=1, keepdims=True) == 0)
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix.T, np.full(n_nodes, 0.15 / n_nodes)
    )


@pytest.fixture
def towns(spark):
    """Build four five-node cliques with high-weight internal edges and low-weight bridges."""
    clique_edges = [
        (a, b, 10)
        for i in range(4)
        for a, b in combinations(range(5 * i, 5 * i + 5), 2)
    ]
    bridge_edges = [(4, 5, 1), (9, 10, 1), (0, 19, 1)]
    return make_df(
        spark, "src int, dst int, weight int", [*clique_edges, *bridge_edges]
    )


def test_detects_one_community_per_clique(spark, towns):
    assignments = {
        (node // 5, community)
        for node, community in sorted_rows(detect_communities(towns, 100))
    }
    assert len(assignments) == len({community for _, community in assignments}) == 4


def test_communities_respect_size_limit(spark, towns):
    sizes = Counter(
        community for _, community in sorted_rows(detect_communities(towns, 3))
    )
    assert sizes.total() == 20 and max(sizes.values()) == 3


def test_most_transitions_are_intra_zone(spark, awkward):
    zones = (
        sessions.cell_mobility_zones(spark, awkward)
        .toPandas()
        .set_index("nr_cell_label")
    )
    transitions = sorted_rows(run_sql(sessions_sql.CELL_TRANSITIONS, awkward))
    total_moves = sum(moves for _, _, moves, _ in transitions)
    intra_zone_moves = sum(
        moves for a, b, moves, _ in transitions if zones.zone[a] == zones.zone[b]
    )
    assert zones.moves_inside.sum() == 2 * intra_zone_moves
    assert zones.moves_across.sum() == 2 * (total_moves - intra_zone_moves)
    assert (
        intra_zone_moves / total_moves > 0.6 and zones.zone_cells.max() < len(zones) / 2
    )
