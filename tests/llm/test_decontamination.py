"""Test decontamination against a brute-force comparison of every window and benchmark item."""

from itertools import combinations

import pytest

from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.documents import EDGE_CASE_ROWS, documents, words
from towerline.llm import decontamination
from towerline.llm.corpus import TABLE_SCHEMAS
from towerline.llm.decontamination import OverlapRule, flag_contamination

BENCHMARK_ITEMS = {
    n: [f"i{n}w{pos}" for pos in range(size)] for n, size in enumerate((13, 30, 9, 7))
}


def brute_force_overlaps(text: str) -> tuple[list[int], set[int]]:
    doc_words = text.split()
    item_ids = set()
    covered = set()
    for item_id, item in BENCHMARK_ITEMS.items():
        width = min(len(item), 13)
        for start in range(len(doc_words) - width + 1 if width >= 8 else 0):
            for item_start in range(len(item) - width + 1):
                match_count = sum(
                    doc_words[start + n] == item[item_start + n] for n in range(width)
                )
                if match_count >= (11 if width == 13 else width):
                    item_ids.add(item_id)
                    covered.update(range(start, start + width))
    return sorted(item_ids), covered


def substitute_words(item: list[str], positions: tuple[int, ...]) -> list[str]:
    return ["other" if pos in positions else word for pos, word in enumerate(item)]


@pytest.fixture
def benchmark(spark):
    rows = [(item_id, " ".join(item)) for item_id, item in BENCHMARK_ITEMS.items()]
    edge_rows = [
        rows[0],
        (7, None),
        (8, ""),
        (None, "this item has no id but still counts"),
    ]
    return make_df(spark, TABLE_SCHEMAS["benchmark"], rows + edge_rows)


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_overlaps_match_brute_force(
    request, spark, benchmark, monkeypatch, large_benchmark
):
    if large_benchmark:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(decontamination, "_MAX_BITMAP_BITS", 64)
    passages = [
        substitute_words(BENCHMARK_ITEMS[0], positions)
        for n in (2, 3)
        for positions in combinations(range(13), n)
    ]
    passages += [
        BENCHMARK_ITEMS[1][a:b]
        for a, b in ((0, 30), (0, 11), (5, 15), (5, 16), (19, 30))
    ]
    passages += [
        BENCHMARK_ITEMS[2],
        substitute_words(BENCHMARK_ITEMS[2], (8,)),
        BENCHMARK_ITEMS[3],
        BENCHMARK_ITEMS[0] + BENCHMARK_ITEMS[2],
    ]
    texts = [
        " ".join(words(n, n % 4) + p + words(-n, n % 3)) for n, p in enumerate(passages)
    ]
    # A match must not span adjacent documents.
    texts += [" ".join(BENCHMARK_ITEMS[0][:9]), " ".join(BENCHMARK_ITEMS[0][9:])]
    for row in flag_contamination(
        documents(spark, enumerate(texts)), benchmark
    ).collect():
        covered = {pos for span in row.overlaps for pos in range(*span)}
        assert (row.item_ids, covered) == brute_force_overlaps(row.text)
        assert row.contaminated == bool(covered)


def test_handles_case_punctuation_long_texts_and_edge_cases(spark, benchmark):
    contaminated_rows = [
        (1, ",\n".join(BENCHMARK_ITEMS[0]).upper()),
        (2, " ".join(words("long", 200_000) + BENCHMARK_ITEMS[2])),
        (None, "This item has no id, but still counts."),
    ]
    flagged_df = flag_contamination(
        documents(spark, [*contaminated_rows, contaminated_rows[0], *EDGE_CASE_ROWS]),
        benchmark,
    )
    expected = [(1, True, [0]), (1, True, [0]), (2, True, [2]), (None, True, [])]
    expected += [(doc_id, False, []) for doc_id, _ in EDGE_CASE_ROWS]
    assert_same_rows(flagged_df.select("doc_id", "contaminated", "item_ids"), expected)
    assert (
        not flag_contamination(documents(spark, contaminated_rows), benchmark.limit(0))
        .first()
        .contaminated
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask avoids"):
        OverlapRule(masks=("1111111",))
