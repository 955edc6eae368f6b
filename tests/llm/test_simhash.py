"""Test SimHash grouping against reference fingerprints and a brute-force pairwise comparison."""

import random
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from tests.building import make_df
from tests.comparing import assert_same_rows, sorted_rows
from tests.llm.documents import EDGE_CASE_ROWS, documents, generate_text, words
from towerline.llm import simhash


def reference_fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxhash.xxh64(b" ".join(shingle), 42).intdigest() for shingle in shingles]
    return to_signed_int64(
        sum((2 * sum(h >> n & 1 for h in hashes) > len(hashes)) << n for n in range(64))
    )


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def find_near_duplicate_pairs(fingerprints: Iterable[int]) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    groups = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in groups[src]:
            merged = groups[src] | groups[dst]
            groups |= dict.fromkeys(merged, merged)
    return groups


@pytest.mark.parametrize(("tile_points", "strangers"), [(1024, 4), (40, 0.001)])
def test_connected_components_match_brute_force(
    spark, monkeypatch, tile_points, strangers
):
    monkeypatch.setattr(simhash, "_STRANGERS_PER_CELL", strangers)
    rng = random.Random(0)
    fingerprints = {0, -1, -(2**63)}
    for _ in range(60):
        bits = rng.getrandbits(64)
        for _ in range(6):
            bits ^= sum(1 << n for n in rng.sample(range(64), rng.choice((3, 3, 4))))
            fingerprints.add(to_signed_int64(bits))
    fingerprints |= {to_signed_int64(bits ^ mask << 20) for mask in range(256)}
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(fingerprints))
    edges = sorted_rows(
        simhash.find_near_duplicate_edges(fingerprints_df, 3, tile_points)
    )
    assert components(fingerprints, edges) == components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert len(edges) < len(find_near_duplicate_pairs(fingerprints)) / 2


def test_groups_near_duplicates_and_keeps_one_per_group(spark):
    base_words = words("base", 600)
    rows = [(n, " ".join(base_words[: 600 - 2 * n])) for n in range(30)]
    rows += [
        (40, "Tie of TWO shingles"),
        (41, "tie\tof two\nSHINGLES"),
        (42, "É"),
        (43, "é"),
    ]
    rows += [(44, generate_text("long", 20_000)), *EDGE_CASE_ROWS]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = components(fingerprints, find_near_duplicate_pairs(set(fingerprints)))
    ids = [doc_id for doc_id, _ in rows]
    doc_groups = [
        (n, groups[fp])
        for n, fp in zip(ids, fingerprints, strict=True)
        if n is not None
    ]
    min_id_by_group = {
        group: min(
            (n for n, doc_group in doc_groups if doc_group == group), default=None
        )
        for group in groups.values()
    }
    docs = documents(spark, rows)
    actual = simhash.group_near_duplicates(docs).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(
        actual,
        [
            (n, fp, min_id_by_group[groups[fp]])
            for n, fp in zip(ids, fingerprints, strict=True)
        ],
    )
    assert max(map(len, groups.values())) > 2

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id"), zip(min_id_by_group.values()))
