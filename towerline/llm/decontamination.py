"""Benchmark decontamination using spaced seeds, which tolerate word substitutions.

A seed is the hash of the words at a mask's 1 positions. Documents and benchmark items are joined on
their seeds, and each hit is verified by comparing the surrounding words. A bitmap of the item seeds
filters out nearly all corpus seeds before the join, with no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    mix64,
    iter_text_slices,
)
from towerline.llm.corpus import document_key, let, merge_spans, span, join_doc_results
from towerline.llm.words import Words
from towerline.scratch import as_lookup

# Bitmap size per seed, capped at 32 MB in total. Past the cap, only the false positive rate grows.
_BITS_PER_SEED = 1024
_MAX_BITMAP_BITS = 1 << 28


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full, and items with fewer than
    ``min_words`` words are ignored. Masks that could miss an overlap raise ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self) -> None:
        placements = [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"no mask avoids substitutions at {mismatches}")
        if self.min_words < min(map(len, self.masks)) or self.window > 32:
            raise ValueError(
                "min_words must fit a mask, and the window is 32 words at most"
            )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return one row per verified hit: the ``doc`` key, ``item_id`` and the matched ``words`` span."""
    seed_schema = "seed bigint, place int, length int, context array<bigint>"
    items = benchmark.select(F.col("item_id").alias("owner"), "text").distinct()
    item_seeds = as_lookup(
        items.mapInArrow(
            partial(_generate_seeds, rule, None),
            f"owner {items.dtypes[0][1]}, {seed_schema}",
        )
        .filter(F.col("length") >= rule.min_words)
        .select("seed", F.struct("owner", "place", "length", "context").alias("item"))
    )
    texts = docs.select(document_key().alias("owner"), "text")
    generate_candidates = partial(_generate_seeds, rule, _build_seed_bitmap(item_seeds))
    doc_seeds = texts.mapInArrow(
        generate_candidates, f"owner {texts.dtypes[0][1]}, {seed_schema}"
    )
    return doc_seeds.join(item_seeds, "seed").select(
        F.col("owner").alias("doc"),
        F.col("item.owner").alias("item_id"),
        F.explode(_matching_windows(rule)).alias("words"),
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Add a ``contaminated`` flag, the matched ``item_ids`` and the ``overlaps`` spans.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits, compared by
    64-bit hash ignoring case and punctuation; ``overlaps`` are half-open ranges of word indices.
    Items with a null id still count as contamination. An empty benchmark flags nothing.
    """
    overlaps_df = (
        find_overlaps(docs, benchmark, rule or OverlapRule())
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.collect_set("words").alias("overlaps"),
        )
        .withColumn("overlaps", merge_spans(F.col("overlaps")))
    )

    def build_result(matched: Column) -> Column:
        array_cols = (
            F.coalesce(matched[name], F.array()).alias(name)
            for name in overlaps_df.columns[1:]
        )
        return F.struct(matched.isNotNull().alias("contaminated"), *array_cols)

    return join_doc_results(docs, overlaps_df, build_result)


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a bitmap, packed into 64-bit integers, with a bit set per seed, indexed by its low bits."""
    num_bits = min(
        1 << (max(seeds.count(), 1) * _BITS_PER_SEED).bit_length(), _MAX_BITMAP_BITS
    )
    nonzero_blocks = (
        seeds.groupBy(F.shiftright(F.pmod("seed", F.lit(num_bits)), 6).alias("index"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(seed & 63 AS INT))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_blocks["index"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return bitmap


def _generate_seeds(
    rule: OverlapRule, bitmap: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield seeds that pass the bitmap filter, with ``window - 1`` word hashes of context per side."""
    radius = rule.window - 1
    multipliers = (
        mix64(np.arange(1, rule.window + 1, dtype=np.uint64)).view(np.int64) | 1
    )
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            words = Words.split(texts)
            num_words = len(words.text)
            text_offsets = sizes_to_offsets(words.counts)
            hashes = np.pad(words.hashes().view(np.int64), (radius, radius + 1))
            contexts = np.lib.stride_tricks.sliding_window_view(hashes, 2 * radius + 1)[
                :num_words
            ]
            for mask in rule.masks:
                seeds = sum(
                    contexts[:, radius + pos] * multipliers[pos]
                    for pos in _mask_positions(mask)
                )
                if bitmap is None:
                    candidates = np.arange(num_words)
                else:
                    bitmap_bits = bitmap.take((seeds >> 6) & (len(bitmap) - 1)) >> (
                        seeds & 63
                    )
                    candidates = np.flatnonzero(bitmap_bits & 1)
                candidates = candidates[
                    candidates + len(mask) <= text_offsets[words.text[candidates] + 1]
                ]
                text_idx = words.text[candidates]
                columns = {
                    "owner": batch["owner"][row_slice].take(text_idx),
                    "seed": seeds[candidates],
                    "place": (candidates - text_offsets[text_idx]).astype(np.int32),
                    "length": words.counts[text_idx].astype(np.int32),
                    "context": to_list_array(
                        contexts[candidates].ravel(),
                        np.full_like(text_idx, 2 * radius + 1),
                    ),
                }
                yield pa.record_batch(columns)


def _matching_windows(rule: OverlapRule) -> Column:
    """Return the document span covered by a hit's matching windows, as an array; null if none match."""
    radius, item = rule.window - 1, F.col("item")
    match_bitmask = sum(
        F.shiftleft((F.col("context")[pos] == item["context"][pos]).cast("long"), pos)
        for pos in range(2 * radius + 1)
    )
    width = F.least(item["length"], F.lit(rule.window))
    min_matches = F.when(width < rule.window, width).otherwise(
        rule.window - rule.substitutions
    )
    # A window starts ``offset`` words before the hit and must fit within both texts.
    max_offset = F.least(F.col("place"), item["place"], width - 1)
    min_offset = width - F.least(
        F.col("length") - F.col("place"), item["length"] - item["place"]
    )

    def is_match(match_bits: Column, offset: Column) -> Column:
        window_mask = F.call_function("shiftleft", F.lit(1).cast("long"), width) - 1
        window_bits = F.call_function(
            "shiftright", match_bits, radius - offset
        ).bitwiseAND(window_mask)
        return offset.between(min_offset, max_offset) & (
            F.bit_count(window_bits) >= min_matches
        )

    def covered_span(offsets: Column) -> Column:
        first_start, last_start = (
            F.col("place") - agg(offsets) for agg in (F.array_max, F.array_min)
        )
        return F.when(
            F.size(offsets) > 0, F.array(span(first_start, last_start + width))
        )

    all_offsets = F.lit(list(range(rule.window)))
    matching_offsets = let(
        match_bitmask,
        lambda bits: F.filter(all_offsets, lambda offset: is_match(bits, offset)),
    )
    return let(matching_offsets, covered_span)
