"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments. The
Manhattan distance between two points is a lower bound on the Hamming distance between their
fingerprints, so a range join on the points finds every near-duplicate pair. Each candidate pair is
then verified using the exact Hamming distance.

A single grid over all axes would require probing thousands of neighbouring cells per point, so the
axes are split into groups instead. Points within distance d differ in at most d groups, so they
share a cell in at least one of the grids that each omit d groups.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline.functions.columns import quoted
from towerline.llm.batches import bounded_slices, sizes_to_offsets, make_text_udf
from towerline.llm.corpus import document_key, unique_column_name, workspace
from towerline.operators.combine import keep_first
from towerline.operators.graph import connected_components
from towerline.scratch import as_lookup, staged

SEED = 42
SEGMENT_BITS = 2
SEGMENTS = 64 // SEGMENT_BITS
MAX_GRIDS = 256

# Probability that two random segments have the same popcount.
_CHANCE_TIE = comb(2 * SEGMENT_BITS, SEGMENT_BITS) / 4**SEGMENT_BITS
_STRANGERS_PER_CELL = 4
_POINTS_PER_SLICE = 1 << 16


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a signed integer.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set
    in the XXH64 hashes of more than half of all shingles, including duplicates. A text with fewer
    than ``shingle_words`` words is a single shingle. A null or blank text has fingerprint 0.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "bigint")(text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_points: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``representative`` for every row.

    Fingerprints share an edge if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. The representative is the component's first document ordered by id (nulls last) and
    then by text hash. The ``doc`` column holds each row's document key.

    Identical fingerprints are deduplicated before the search. Cells with more than ``tile_points``
    points are split across tasks, and each task emits only a spanning forest of its matches.
    """
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    first_doc = F.min("first").alias("first")
    with workspace(docs.sparkSession) as scope:
        fingerprints = scope.keep(
            staged(docs.select(document_key().alias("doc"), fingerprint_col))
        )
        with_sort_key = fingerprints.withColumn(
            "first", F.struct(F.isnull("doc.doc_id").alias("last"), "doc")
        )
        distinct_fingerprints = staged(
            with_sort_key.groupBy("fingerprint").agg(first_doc)
        )
        edges = staged(
            find_near_duplicate_edges(distinct_fingerprints, max_distance, tile_points)
        )
        nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        components = connected_components(nodes, edges).withColumnRenamed(
            "node", "fingerprint"
        )
        members = distinct_fingerprints.join(components, "fingerprint", "left")
        members = members.withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
        representatives = as_lookup(members.groupBy("component").agg(first_doc))
        groups = as_lookup(
            members.drop("first").join(representatives, "component").drop("component")
        )
    return fingerprints.join(groups, "fingerprint").select(
        "doc.doc_id",
        "fingerprint",
        F.col("first.doc.doc_id").alias("component_id"),
        (F.col("doc") == F.col("first.doc")).alias("representative"),
        "doc",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, even if that row has exact duplicates."""
    key_col = unique_column_name(docs, "key")
    tiebreak_col = unique_column_name(docs, "tie")
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    representatives = as_lookup(
        groups.filter("representative").select(F.col("doc").alias(key_col)).distinct()
    )
    non_text_cols = [quoted(name) for name in docs.columns if name != "text"]
    keyed = docs.withColumns(
        {key_col: document_key(), tiebreak_col: F.struct(*non_text_cols).cast("string")}
    )
    return keep_first(
        keyed.join(representatives, key_col, "left_semi"), [key_col], [tiebreak_col]
    ).drop(key_col, tiebreak_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_points: int
) -> DataFrame:
    """Return near-duplicate edges (``src``, ``dst``) between distinct fingerprints.

    The edges yield the same connected components as the set of all pairs within ``max_distance``.
    """
    fingerprint_col = F.col("fingerprint")
    point = F.array(
        *(
            F.bit_count(
                F.shiftrightunsigned(fingerprint_col, shift).bitwiseAND(
                    (1 << SEGMENT_BITS) - 1
                )
            )
            for shift in range(0, 64, SEGMENT_BITS)
        )
    )
    num_groups = _choose_axis_group_count(fingerprints.count(), max_distance)
    group_hashes = [
        F.xxhash64(
            F.lit(group),
            *(F.col("point")[axis] for axis in range(group, SEGMENTS, num_groups)),
        )
        for group in range(num_groups)
    ]
    cell_keys = [
        F.xxhash64(*(F.col("parts")[group] for group in grid))
        for grid in combinations(range(num_groups), num_groups - max_distance)
    ]
    cell_assignments = (
        fingerprints.select(fingerprint_col, point.alias("point"))
        .select(fingerprint_col, F.array(*group_hashes).alias("parts"))
        .select(fingerprint_col, F.explode(F.array(*cell_keys)).alias("cell"))
    )
    # Handle skew by splitting oversized cells into shards and creating one tile per pair of shards.
    skewed_cells = (
        cell_assignments.groupBy("cell").count().filter(F.col("count") > tile_points)
    )
    num_shards = F.coalesce(F.ceil(F.col("count") / tile_points), F.lit(1))
    shard = F.pmod(F.xxhash64(fingerprint_col), num_shards)
    other_shard = F.col("other")
    tiles = (
        cell_assignments.join(as_lookup(skewed_cells), "cell", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_shards - 1)))
        .filter((other_shard != shard) | (num_shards == 1))
        .groupBy("cell", F.least(shard, other_shard), F.greatest(shard, other_shard))
        .agg(F.collect_list(fingerprint_col).alias("points"))
        .filter(F.size("points") > 1)
    )
    find_edges = partial(_connect_tiles, max_distance)
    return (
        tiles.select("points")
        .mapInArrow(find_edges, "src bigint, dst bigint")
        .distinct()
    )


def _choose_axis_group_count(num_points: int, max_distance: int) -> int:
    """Choose how many groups to split the axes into.

    More groups mean more grids with fewer collisions per cell. The same near-duplicate pairs are
    found for any number of groups.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 1}")
    for num_groups in range(max_distance + 1, SEGMENTS):
        expected_collisions = num_points * _CHANCE_TIE ** (
            SEGMENTS * (num_groups - max_distance) / num_groups
        )
        if (
            expected_collisions <= _STRANGERS_PER_CELL
            or comb(num_groups + 1, max_distance) > MAX_GRIDS
        ):
            return num_groups
    return SEGMENTS


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        )
        hashes = [
            xxhash.xxh64_intdigest(shingle, SEED)
            for shingle in map(b" ".join, shingles)
        ]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        majority_bits[row] = 2 * bits.sum(axis=0, dtype=np.uint32) > len(hashes)
    return pa.array(np.packbits(majority_bits).view(">i8").astype(np.int64))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((parent_nodes := parents[nodes]) != nodes).any():
        parents[nodes] = parents[parent_nodes]
        nodes = parents[parent_nodes]
    return nodes


def _connect_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Range-join the points within each tile and merge the matches using union-find.

    Emits an edge from the smallest fingerprint of each tile-local component to every other member.
    """
    shifts = np.arange(0, 64, SEGMENT_BITS, dtype=np.uint64)
    for batch in batches:
        sizes = batch["points"].value_lengths().to_numpy()
        for rows in bounded_slices(sizes, _POINTS_PER_SLICE):
            tile_ends = np.repeat(sizes_to_offsets(sizes[rows])[1:], sizes[rows])
            fingerprints = batch["points"][rows].flatten().to_numpy()
            fingerprints = fingerprints[np.lexsort((fingerprints, tile_ends))]
            bits = fingerprints.view(np.uint64)
            segments = (bits[:, None] >> shifts) & ((1 << SEGMENT_BITS) - 1)
            points = np.bitwise_count(segments).view(np.int8)
            nodes = np.arange(len(bits))
            parents, left, offset = nodes.copy(), nodes, 1
            while len(left := left[left + offset < tile_ends[left]]):
                abs_diffs = np.abs(
                    points.take(left, axis=0) - points.take(left + offset, axis=0)
                )
                matches = left[abs_diffs.sum(axis=1, dtype=np.int8) <= max_distance]
                matches = matches[
                    np.bitwise_count(bits[matches] ^ bits[matches + offset])
                    <= max_distance
                ]
                while len(matches):
                    left_roots = _find_roots(parents, matches)
                    right_roots = _find_roots(parents, matches + offset)
                    np.minimum.at(
                        parents,
                        np.maximum(left_roots, right_roots),
                        np.minimum(left_roots, right_roots),
                    )
                    matches = matches[left_roots != right_roots]
                offset += 1
            roots = _find_roots(parents, nodes)
            is_non_root = roots != nodes
            yield pa.record_batch(
                {
                    "src": fingerprints[roots[is_non_root]],
                    "dst": fingerprints[is_non_root],
                }
            )
