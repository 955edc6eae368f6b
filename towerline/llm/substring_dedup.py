"""Exact substring deduplication: remove long repeated substrings using a suffix array.

A window is the ``min_bytes``-byte substring at a given position. It is a duplicate if its suffix
shares that prefix with a neighbour in the suffix array, which ``suffix_sort`` builds.

Lossless prefilters reduce the sort input. Texts are split into chunks: runs of windows with the
same anchor (the minimizer, or minimum-hash substring). Equal windows have equal anchors, so chunks
with a unique anchor contain no duplicates and are skipped. Identical chunks are marked as full
duplicates and collapsed to one representative. Where distinct chunks share an anchor, one copy of
each is a candidate for the sort. Candidates are then re-chunked with longer anchors, and windows
whose long anchor is unique are dropped.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline.llm.batches import (
    bounded_slices,
    chain_hashes,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    to_struct_array,
    iter_text_slices,
)
from towerline.llm.corpus import let, merge_spans, span, join_doc_results, workspace
from towerline.llm.packets import (
    PACKET_SCHEMA,
    assign_buckets,
    estimate_num_buckets,
    from_packets,
    to_packets,
)
from towerline.llm.suffix_sort import (
    SuffixSorter,
    BlockedText,
    serialize_array,
    deserialize_array,
)
from towerline.operators.combine import union_all
from towerline.scratch import as_lookup, staged

# Approximate limit on key ranges per sort, which bounds the sample size and the number of range
# boundaries. Larger inputs are sorted in several rounds, each covering a subset of the anchors.
MAX_RANGES = 1 << 14
# The shuffle has one row per (block, range) pair. Above this many ranges, block and range sizes
# scale with the square root of the input size, so the row count grows linearly, not quadratically.
FEW_RANGES = 1 << 10

_WORD_BYTES = 8
_OFFSET_BITS = 8
_CACHED_BYTES = 1 << 15
_SLICE_BYTES = 1 << 23

_KEY = ("id_hash", "text_hash")
_KEY_TYPE = "struct<id_hash: bigint, text_hash: bigint>"
_PIECE = np.dtype(
    {
        "names": [*_KEY, "anchor", "digest", "start", "end", "copied", "leads"],
        "formats": ["i8", "i8", "i8", "i8", "i4", "i4", "?", "?"],
    }
)
_RUN = np.dtype([("anchor", "i8"), ("block", "i8"), ("start", "i4"), ("windows", "i2")])
_SIFTED = f"""
    doc {_KEY_TYPE}, copied array<struct<start: int, end: int>>,
    disputed array<struct<start: int, end: int, anchor: bigint>>
"""
_BLOCKS = f"""
    symbols binary, wanted binary, size bigint, windows bigint,
    regions array<struct<doc: {_KEY_TYPE}, place: bigint, start: bigint>>
"""


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    block_bytes: int = 1 << 18,
    range_keys: int = 1 << 18,
) -> DataFrame:
    """Add ``removed_spans`` (half-open UTF-8 byte ranges) and ``kept_bytes`` (the remaining text).

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs at another
    position, in the same text or another, including overlapping matches. All occurrences are
    removed, including the first, and a duplicate row counts as a separate text. Matches never
    cross text boundaries. Spans are byte-exact and may split a multi-byte character. Null text is
    treated as empty.

    ``block_bytes`` and ``range_keys`` control task size and don't affect the result. Large sorts
    scale each of them up by at most a factor of four.
    """
    if min_bytes < _WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {_WORD_BYTES}")
    texts = docs.select(_key().alias("doc"), "text")
    with workspace(docs.sparkSession) as scope:
        classified = staged(
            _classify_chunks(
                texts, min_bytes, estimate_num_buckets(docs, 64 * block_bytes)
            )
        )
        span_dfs = [classified.select("doc", F.inline("copied"))]

        candidates = classified.select(F.inline("disputed"))
        candidate_bytes = (
            candidates.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
        )
        num_rounds = ceil(candidate_bytes / (MAX_RANGES * range_keys))
        scale = sqrt(
            max(1, candidate_bytes / max(num_rounds, 1) / (FEW_RANGES * range_keys))
        )
        block_bytes = ceil(block_bytes * scale)
        sorter = SuffixSorter(scope, ceil(range_keys * scale))
        for round_idx in range(num_rounds):
            round_chunks = F.expr(
                f"filter(disputed, piece -> piece.anchor % {num_rounds} = {round_idx})"
            )
            chunks = F.transform(round_chunks, lambda chunk: chunk.dropFields("anchor"))
            round_df = classified.select("doc", chunks.alias("pieces")).filter(
                F.size("pieces") > 0
            )
            span_dfs.append(
                _repeated_windows(texts, round_df, min_bytes, block_bytes, sorter)
            )

        spans = F.collect_set(span(F.col("start"), F.col("end"))).alias("spans")
        removed = union_all(span_dfs).groupBy("doc").agg(spans)
        merged = removed.withColumn("spans", merge_spans(F.col("spans")))
        return join_doc_results(docs, merged, _remove_spans, _key)


def _key() -> Column:
    """Build a fixed-width document key, regardless of the ``doc_id`` type."""
    return F.struct(
        F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("text").alias("text_hash")
    )


def _classify_chunks(texts: DataFrame, min_bytes: int, num_buckets: int) -> DataFrame:
    """Return duplicate chunk spans (``copied``) and sort candidates (``disputed``) per ``doc``."""

    def partition_by_anchor(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                chunks = _build_chunk_records(min_bytes, text_slice, batch["doc"][rows])
                chunks = _mark_duplicate_chunks(chunks)
                # Only representatives need grouping by anchor. Spread the rest to avoid skew.
                shuffle_keys = np.where(
                    chunks["leads"], chunks["anchor"], np.arange(len(chunks))
                )
                yield to_packets(chunks, assign_buckets(shuffle_keys, num_buckets))

    def partition_matches_by_document(packets: pa.Table) -> pa.Table:
        chunks = from_packets(packets, _PIECE)
        marked = _mark_duplicate_chunks(chunks[chunks["leads"]])
        representatives = np.flatnonzero(marked["leads"])
        marked["leads"][representatives] = _is_duplicated(
            marked["anchor"][representatives]
        )
        matches = marked[marked["leads"] | marked["copied"]]
        matches = np.concatenate([matches, chunks[~chunks["leads"]]])
        return pa.table(
            to_packets(matches, assign_buckets(_hash_chunk_keys(matches), num_buckets))
        )

    return (
        texts.mapInArrow(partition_by_anchor, PACKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(partition_matches_by_document, PACKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_group_by_document, _SIFTED)
    )


def _hash_chunk_keys(chunks: np.ndarray) -> np.ndarray:
    return chain_hashes(*(chunks[name].view(np.uint64) for name in _KEY))


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1


def _mark_duplicate_chunks(chunks: np.ndarray) -> np.ndarray:
    """Flag identical chunks as ``copied`` and set ``leads`` on one representative per group.

    Representatives are consistently taken from the same document, so they tend to be adjacent.
    """
    is_duplicate = _is_duplicated(chunks["digest"])
    duplicates = chunks[is_duplicate]
    position_keys = _hash_chunk_keys(duplicates) + duplicates["start"].astype(np.uint64)
    order = np.lexsort((position_keys, duplicates["digest"]))
    duplicates = duplicates[order[run_starts(position_keys[order])]]
    duplicates["copied"], duplicates["leads"] = True, False
    duplicates["leads"][run_starts(duplicates["digest"])] = True
    return np.concatenate([chunks[~is_duplicate], duplicates])


def _group_by_document(packets: pa.Table) -> pa.Table:
    chunks = from_packets(packets, _PIECE)
    chunks = chunks[np.lexsort((chunks["start"], _hash_chunk_keys(chunks)))]
    doc_starts = run_starts(_hash_chunk_keys(chunks))

    def collect_spans(indices: np.ndarray, **fields: np.ndarray) -> pa.Array:
        sizes = np.diff(np.searchsorted(indices, doc_starts), append=len(indices))
        return to_list_array(
            to_struct_array(start=chunks["start"][indices], **fields), sizes
        )

    candidates = np.flatnonzero(chunks["leads"])
    duplicates = np.flatnonzero(chunks["copied"])
    is_new_span = chunks["start"][duplicates] > np.roll(chunks["end"][duplicates], 1)
    is_new_span[run_starts(_hash_chunk_keys(chunks[duplicates]))] = True
    columns = {
        "doc": to_struct_array(**{name: chunks[name][doc_starts] for name in _KEY}),
        "copied": collect_spans(
            duplicates[is_new_span],
            end=chunks["end"][duplicates[np.roll(is_new_span, -1)]],
        ),
        "disputed": collect_spans(
            candidates,
            end=chunks["end"][candidates],
            anchor=chunks["anchor"][candidates],
        ),
    }
    return pa.table(columns)


def _build_chunk_records(
    min_bytes: int, texts: list[bytes], keys: pa.StructArray
) -> np.ndarray:
    # Chunking makes many passes over the hashes and is several times faster if they fit in CPU cache.
    slices = bounded_slices(np.array([len(text) for text in texts]), _CACHED_BYTES)
    anchor_bytes = min_bytes * 3 // 5
    columns = zip(
        *(_compute_chunks(min_bytes, anchor_bytes, texts[rows]) for rows in slices),
        strict=True,
    )
    counts, *fields = map(np.concatenate, columns)
    doc_keys = (np.repeat(keys.field(name).to_numpy(), counts) for name in _KEY)
    chunks = np.empty(counts.sum(), _PIECE)
    for name, values in zip(
        _PIECE.names, [*doc_keys, *fields, False, True], strict=True
    ):
        chunks[name] = values
    return chunks


def _compute_chunks(
    min_bytes: int, anchor_bytes: int, texts: list[bytes]
) -> tuple[np.ndarray, ...]:
    """Return the chunk count per text, followed by each chunk's anchor, digest, start and end."""
    anchor_bytes = max(_WORD_BYTES, anchor_bytes, min_bytes - (1 << _OFFSET_BITS) + 1)
    offsets = sizes_to_offsets([len(text) for text in texts])
    data = b"".join([*texts, bytes(min_bytes)])
    hashes = mix64(np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=(1,)))
    width = _WORD_BYTES
    while step := min(width, anchor_bytes - width):
        hashes = chain_hashes(hashes[:-step], hashes[step:])
        width = width + step

    # Compute each window's minimum hash, with its offset in the window packed into the low bits.
    min_hashes = hashes >> _OFFSET_BITS << _OFFSET_BITS
    width = 1
    while step := min(width, min_bytes - anchor_bytes + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:] + np.uint64(step))
        width = width + step

    window_counts = np.maximum(np.diff(offsets) - min_bytes + 1, 0)
    is_boundary = np.ones(len(min_hashes), bool)
    is_boundary[1:] = min_hashes[1:] + np.uint64(1) != min_hashes[:-1]
    is_boundary[offsets] = is_boundary[offsets[:-1] + window_counts] = True
    bounds = np.flatnonzero(is_boundary)
    text = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    is_valid = bounds[:-1] < offsets[text] + window_counts[text]
    text, starts, ends = (
        text[is_valid],
        bounds[:-1][is_valid],
        bounds[1:][is_valid] + min_bytes - 1,
    )

    # Three anchor-sized substrings (first, middle, last) are enough to cover any chunk.
    last_starts = ends - anchor_bytes
    digests = (ends - starts).view(np.uint64)
    for positions in (starts, (starts + last_starts) // 2, last_starts):
        digests = chain_hashes(digests, hashes[positions])
    counts = np.bincount(text, minlength=len(texts))
    anchors = min_hashes[starts] >> _OFFSET_BITS
    return (
        counts,
        anchors,
        digests.view(np.int64),
        starts - offsets[text],
        ends - offsets[text],
    )


def _repeated_windows(
    texts: DataFrame,
    chunks: DataFrame,
    min_bytes: int,
    block_bytes: int,
    sorter: SuffixSorter,
) -> DataFrame:
    """Return ``doc``, ``start`` and ``end`` for each run of duplicate windows in ``chunks``."""
    joined = texts.join(as_lookup(chunks), "doc")
    # Duplicate rows repeat their chunks in the join. This is harmless, as they are true duplicates.
    blocks = joined.mapInArrow(partial(_build_blocks, min_bytes, block_bytes), _BLOCKS)
    raw_blocks = staged(blocks.withColumn("block", F.monotonically_increasing_id()))
    num_buckets = ceil(
        raw_blocks.agg(F.sum("windows")).first()[0] / (4 * sorter.range_keys)
    )
    blocks = staged(_drop_unique_windows(raw_blocks, min_bytes, num_buckets))
    sorter.scope.release(raw_blocks)
    total_bytes, num_windows = blocks.agg(F.sum("size"), F.sum("windows")).first()
    text = BlockedText(
        blocks.select("block", "symbols", "wanted"), total_bytes or 0, num_windows or 0
    )
    ranked, _ = sorter.sort(
        text, min_bytes, beside=blocks.select("block", "regions", "kept")
    )
    ties = ranked.select("regions", "kept", "tied")
    schema = f"doc {_KEY_TYPE}, start int, end int"
    return ties.mapInArrow(partial(_locate_tied_runs, min_bytes), schema)


def _merge_chunks_into_regions(
    text: bytes, chunks: pa.StructArray, min_bytes: int, block_bytes: int
) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """Merge overlapping chunks up to about ``block_bytes``; yield (start, bytes, window starts)."""
    starts, ends = (
        chunks.field(name).to_numpy().astype(np.int64) for name in ("start", "end")
    )
    is_boundary = (starts[1:] > ends[:-1]) | (np.diff(starts // block_bytes) > 0)
    for first, stop in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(starts)]):
        start = starts[first]
        counts = ends[first:stop] - starts[first:stop] - min_bytes + 1
        yield start, text[start : ends[stop - 1]], concat_ranges(
            starts[first:stop] - start, counts
        )


def _build_blocks(
    min_bytes: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, chunks = batch["text"].cast(pa.large_binary()), batch["pieces"]
        batch_regions = [
            (row, *region)
            for row, text in enumerate(texts)
            for region in _merge_chunks_into_regions(
                text.as_py(), chunks[row].values, min_bytes, block_bytes
            )
        ]
        sizes = np.array([len(data) for _, _, data, _ in batch_regions])
        for block_slice in bounded_slices(sizes, block_bytes):
            rows, starts, data, windows = zip(*batch_regions[block_slice], strict=True)
            offsets = sizes_to_offsets(sizes[block_slice])
            wanted = np.zeros(offsets[-1], bool)
            wanted[
                np.concatenate(windows)
                + np.repeat(offsets[:-1], list(map(len, windows)))
            ] = True
            doc_keys = batch["doc"].take(np.array(rows))
            regions = to_struct_array(
                doc=doc_keys, place=offsets[:-1], start=np.array(starts)
            )
            columns = {
                "symbols": [serialize_array(np.frombuffer(b"".join(data), np.uint8))],
                "wanted": [serialize_array(wanted)],
                "size": [len(wanted)],
                "windows": [int(wanted.sum())],
                "regions": to_list_array(regions, [len(regions)]),
            }
            yield pa.record_batch(columns)


def _drop_unique_windows(
    blocks: DataFrame, min_bytes: int, num_buckets: int
) -> DataFrame:
    """Drop windows whose long anchor is unique, along with bytes that no other window covers.

    Long anchors produce too many runs to shuffle for the full corpus, but far fewer than the number
    of sort keys. ``kept`` marks the remaining windows at their original block offsets, which are
    the offsets used by ``regions``.
    """

    def partition_by_anchor(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, symbols, wanted in zip(*batch.columns, strict=True):
                runs = _find_long_anchor_runs(
                    min_bytes,
                    block.as_py(),
                    deserialize_array(symbols),
                    deserialize_array(wanted),
                )
                yield to_packets(runs, assign_buckets(runs["anchor"], num_buckets))

    def partition_unique_runs_by_block(packets: pa.Table) -> pa.Table:
        runs = from_packets(packets, _RUN)
        unique_runs = runs[~_is_duplicated(runs["anchor"]) & (runs["windows"] > 0)]
        return pa.table(to_packets(unique_runs, unique_runs["block"]))

    def prune_block(block: pa.Table, packets: pa.Table) -> pa.Table:
        unique_runs = from_packets(packets, _RUN)
        keep_mask = deserialize_array(block["wanted"][0])
        keep_mask[concat_ranges(unique_runs["start"], unique_runs["windows"])] = False
        prefix_sums = np.cumsum(keep_mask)
        is_covered = prefix_sums > np.pad(prefix_sums, (min_bytes, 0))[: len(keep_mask)]
        columns = {
            "symbols": [
                serialize_array(deserialize_array(block["symbols"][0])[is_covered])
            ],
            "wanted": [serialize_array(keep_mask[is_covered])],
            "size": [int(is_covered.sum())],
            "windows": [int(keep_mask.sum())],
            "regions": block["regions"],
            "block": block["block"],
            "kept": [serialize_array(keep_mask)],
        }
        return pa.table(columns)[: int(keep_mask.any())]

    runs = blocks.select("block", "symbols", "wanted").mapInArrow(
        partition_by_anchor, PACKET_SCHEMA
    )
    unique_runs = runs.groupBy("bucket").applyInArrow(
        partition_unique_runs_by_block, PACKET_SCHEMA
    )
    cogrouped = blocks.groupBy("block").cogroup(unique_runs.groupBy("bucket"))
    return cogrouped.applyInArrow(prune_block, f"{_BLOCKS}, block bigint, kept binary")


def _find_long_anchor_runs(
    min_bytes: int, block: int, symbols: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Return one run per anchor of the ``wanted`` windows; empty if it repeats within the block."""
    _, anchors, _, starts, ends = _compute_chunks(
        min_bytes, min_bytes * 9 // 10, [symbols.tobytes()]
    )
    stops = ends - min_bytes + 1
    prefix_sums = sizes_to_offsets(wanted)
    runs = np.empty(len(starts), _RUN)
    for name, values in zip(
        _RUN.names, [anchors, block, starts, stops - starts], strict=True
    ):
        runs[name] = values
    runs = runs[prefix_sums[stops] > prefix_sums[starts]]
    runs["windows"][_is_duplicated(runs["anchor"])] = 0
    return runs[np.unique(runs["anchor"], return_index=True)[1]]


def _locate_tied_runs(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map runs of tied suffixes from block offsets back to byte spans in the source documents."""
    for batch in batches:
        for regions, keep_mask, is_tied in zip(*batch.columns, strict=True):
            doc_keys, offsets, starts = regions.values.flatten()
            positions = np.flatnonzero(deserialize_array(keep_mask))[
                deserialize_array(is_tied)
            ]
            run_idx = run_starts(positions - np.arange(len(positions)))
            region_idx = (
                np.searchsorted(offsets.to_numpy(), positions[run_idx], side="right")
                - 1
            )
            start = (
                positions[run_idx]
                + (starts.to_numpy() - offsets.to_numpy())[region_idx]
            )
            end = start + np.diff(run_idx, append=len(positions)) + min_bytes - 1
            columns = [
                doc_keys.take(region_idx),
                start.astype(np.int32),
                end.astype(np.int32),
            ]
            yield pa.record_batch(columns, ["doc", "start", "end"])


def _remove_spans(found: Column) -> Column:
    spans = found["spans"]

    def concat_kept_bytes(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(data)))
        # concat_ws requires strings; casting between binary and string preserves the bytes.
        segments = F.zip_with(
            starts, ends, lambda a, b: F.substr(data, a + 1, b - a).cast("string")
        )
        return F.when(found.isNull(), data).otherwise(
            F.concat_ws("", segments).cast("binary")
        )

    return F.struct(
        F.coalesce(spans, F.array()).alias("removed_spans"),
        let(
            F.coalesce(F.col("text"), F.lit("")).cast("binary"), concat_kept_bytes
        ).alias("kept_bytes"),
    )
