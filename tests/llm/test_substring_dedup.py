"""Test suffix sorting and substring deduplication against brute-force Python references."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tests.building import make_df, explain_plan
from tests.llm.documents import EDGE_CASE_ROWS, documents, generate_text
from towerline.llm import substring_dedup, suffix_sort
from towerline.llm.suffix_sort import (
    SuffixSorter,
    BlockedText,
    serialize_array,
    deserialize_array,
)
from towerline.scratch import staged, staging_scope


def assert_removes_all_repeats(
    spark, rows: list[tuple], length: int, **size_options: int
) -> None:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    actual = substring_dedup.remove_duplicate_substrings(
        documents(spark, rows), length, **size_options
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        text = (row.text or "").encode()
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            removed_mask[i : i + length] |= window_counts[text[i : i + length]] > 1
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        assert list(map(tuple, row.removed_spans)) == [
            (run[0], run[-1] + 1) for run in runs
        ]
        assert row.kept_bytes == np.frombuffer(text, np.uint8)[~removed_mask].tobytes()


def test_sorts_suffixes_across_blocks_and_key_ranges(spark):
    rng, depth = random.Random(0), 26
    phrases = [b"abaababa", b"ab" * 9, b"\x00\xff", b"aaaaaaa"]
    texts = [b"".join(rng.choices(phrases, k=30 + n)) for n in range(4)]
    masks = [np.arange(len(text)) <= len(text) - depth for text in texts]
    masks[0][5:90] = False
    rows = [
        (n, serialize_array(np.frombuffer(t, np.uint8)), serialize_array(masks[n]))
        for n, t in enumerate(texts)
    ]
    prefixes = [
        t[i : i + depth] for n, t in enumerate(texts) for i in np.flatnonzero(masks[n])
    ]
    blocks = make_df(spark, "block bigint, symbols binary, wanted binary", rows)
    with staging_scope() as scope:
        text = BlockedText(blocks, sum(map(len, texts)), len(prefixes))
        order = (
            SuffixSorter(scope, range_keys=200)
            .sort(text, depth)[0]
            .toArrow()
            .sort_by("block")
        )
    ranks, tied = (
        np.concatenate([deserialize_array(part) for part in order[n]])
        for n in ("ranks", "tied")
    )
    distinct_prefixes = sorted(set(prefixes))
    assert np.unique(ranks, return_inverse=True)[1].tolist() == list(
        map(distinct_prefixes.index, prefixes)
    )
    assert tied.tolist() == [prefixes.count(prefix) > 1 for prefix in prefixes]


def test_ranks_fit_in_32_bits_with_hundreds_of_key_ranges(spark):
    symbols = np.random.default_rng(0).integers(256, size=20_000, dtype=np.uint8)
    depth = 2
    suffix_mask = np.arange(len(symbols)) <= len(symbols) - depth
    rows = [(0, serialize_array(symbols), serialize_array(suffix_mask))]
    text = BlockedText(
        make_df(spark, "block bigint, symbols binary, wanted binary", rows),
        20_000,
        19_999,
    )
    with staging_scope() as scope:
        order = SuffixSorter(scope, range_keys=64).sort(text, depth)[0].toArrow()
    ranks = deserialize_array(order["ranks"][0])
    bigrams = symbols[:-1].astype(int) * 256 + symbols[1:]
    assert ranks.itemsize <= 4
    assert np.array_equal(
        *(np.unique(values, return_inverse=True)[1] for values in (ranks, bigrams))
    )


def test_sample_ranks_are_assigned_to_blocks_without_join(spark, monkeypatch):
    plans = []

    def staged_spy(df):
        plans.append(explain_plan(df))
        return staged(df)

    monkeypatch.setattr(suffix_sort, "staged", staged_spy)
    passage = generate_text("shared", 20)
    rows = [(n, f"{generate_text(n, 5)}{passage[n:]}") for n in range(4)]
    assert_removes_all_repeats(spark, [*rows, rows[0], *EDGE_CASE_ROWS], 20)
    assert len(plans) > 1 and not any("Join" in plan for plan in plans)


def test_block_and_key_range_pairs_grow_at_most_linearly(spark, monkeypatch):
    measurements = []

    def count_pairs(texts, pieces, min_bytes, block_bytes, sorter):
        spans = pieces.selectExpr("doc", "inline(pieces)")
        size = spans.selectExpr("sum(end - start)").first()[0]
        measurements.append((size, size / block_bytes * size / sorter.range_keys))
        return spans

    monkeypatch.setattr(substring_dedup, "_repeated_windows", count_pairs)
    rng = random.Random(2)
    for count in (20, 80):
        rows = [(n, "".join(rng.choices("ab", k=1000))) for n in range(count)]
        substring_dedup.remove_duplicate_substrings(
            documents(spark, rows), 20, block_bytes=256, range_keys=32
        )
    (small_size, small_pairs), (large_size, large_pairs) = measurements
    assert (
        large_size > 3 * small_size
        and large_pairs / small_pairs <= 1.1 * large_size / small_size
    )


def test_removes_200_byte_duplicates_at_exact_byte_offsets(spark):
    passage = generate_text("shared", 200, "bb")
    other = generate_text("other", 200)
    texts = [
        f"{generate_text(n, 30)}{passage[n * 7 : -1 - n * 11]}{generate_text(-n, 30)}"
        for n in range(12)
    ]
    texts += [
        f"<{other[:199]}>",
        f"[{other[:199]}]",
        f"<{other[300:500]}",
        f"{other[300:500]}]",
    ]
    # Cover a string split across adjacent documents, self-overlapping repeats, and a long document.
    texts += [
        other[600:900],
        other[600:750],
        other[750:900],
        "x" * 200,
        "y" * 201,
        "zé" * 400,
    ]
    texts += [f"{generate_text('long', 30_000)} {generate_text('long', 50)}"]
    duplicate_rows = [(None, generate_text("twice", 60))] * 2
    assert_removes_all_repeats(
        spark, [*enumerate(texts), *duplicate_rows, *EDGE_CASE_ROWS], 200
    )


def test_shared_lines_below_min_length_are_excluded_from_sort(spark, monkeypatch):
    sizes, original_sort = [], SuffixSorter.sort

    def sort_spy(sorter, text, *args, **kwargs):
        sizes.append((text.symbols, text.suffixes))
        return original_sort(sorter, text, *args, **kwargs)

    monkeypatch.setattr(SuffixSorter, "sort", sort_spy)
    rng = random.Random(3)
    lines = [rng.randbytes(7).hex() for _ in range(50)]
    texts = [
        f"{pad_char * 9}{line}{pad_char * 9}" for line in lines for pad_char in "<>"
    ]
    assert_removes_all_repeats(spark, list(enumerate(texts)), 20)
    assert sizes[0] == (0, 0)


@pytest.mark.parametrize("length", [8, 50])
def test_finds_min_length_duplicates_at_any_anchor_offset(spark, length):
    rng = random.Random(length)

    def random_hex(size: int) -> str:
        return rng.randbytes(size).hex()[:size]

    lines = [random_hex(length + extra) for extra in (-1, 0, 0, 1, length // 8) * 30]
    texts = [
        random_hex(rng.randrange(length)) + line + random_hex(length // 2)
        for line in lines * 2
    ]
    edge_cases = [(0, texts[0]), (1, texts[2]), (None, texts[3]), *EDGE_CASE_ROWS]
    assert_removes_all_repeats(
        spark, [*enumerate(texts), *edge_cases], length, block_bytes=1000
    )


def test_small_blocks_ranges_and_rounds_do_not_change_result(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(substring_dedup, "MAX_RANGES", 40)
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("ab", (3, 1), k=n * 4))) for n in range(50)]
    assert_removes_all_repeats(spark, rows, 20, block_bytes=24, range_keys=400)


def test_rejects_min_bytes_below_hash_word_size(spark):
    with pytest.raises(ValueError, match="at least 8"):
        substring_dedup.remove_duplicate_substrings(documents(spark, []), min_bytes=7)
