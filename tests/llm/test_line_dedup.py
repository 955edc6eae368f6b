"""Test line deduplication against a brute-force comparison of all pairs of lines."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.building import explain_plan
from tests.comparing import assert_matches_sql, assert_same_rows, sorted_rows
from tests.llm.documents import EDGE_CASE_ROWS, documents, words
from towerline import scratch
from towerline.llm import line_dedup, queries, queries_sql
from towerline.llm.corpus import read_corpus


def brute_force_dedup(docs, threshold: Fraction) -> list[tuple]:
    rows = docs.orderBy("doc_id", F.xxhash64("text")).select("doc_id", "text").collect()
    seen_token_sets, results = [], {}
    for row in dict.fromkeys(rows):
        lines, removed_lines = (row.text or "").split("\n"), []
        for index, line in enumerate(lines):
            if tokens := set(line.encode().split()):
                if any(
                    len(tokens & other) >= threshold * len(tokens | other)
                    for other in seen_token_sets
                ):
                    removed_lines.append(index)
                seen_token_sets.append(tokens)
        clean_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_lines
        )
        results[row] = (*row, row.text and clean_text, removed_lines)
    return [results[row] for row in rows]


def make_near_duplicate_lines() -> list[tuple]:
    """Generate variants of a few lines, with Jaccard similarities on both sides of any threshold."""
    rng = random.Random(1)
    word_pool = words("pool", 150)

    def make_variant() -> str:
        seed = rng.randrange(40)
        base_words = random.Random(seed).sample(word_pool, 1 + seed)
        line = [word for word in base_words if rng.random() > 0.1]
        line += rng.sample(word_pool, rng.randint(0, 1 + seed // 8))
        return rng.choice(" \t").join(rng.sample(line, len(line)))

    return [
        (n, "\n".join(make_variant() for _ in range(rng.randint(1, 8))))
        for n in range(120)
    ]


@pytest.fixture
def staged_tables(monkeypatch) -> list[tuple]:
    """Record the columns, row count and query plan of each table that the operator stages."""
    recorded = []

    def stage_and_record(df):
        staged_df = scratch.staged(df)
        recorded.append((staged_df.columns, staged_df.count(), explain_plan(df)))
        return staged_df

    monkeypatch.setattr(line_dedup, "staged", stage_and_record)
    return recorded


@pytest.mark.parametrize(("threshold", "all_crowded"), [("0.8", False), ("0.6", True)])
def test_removes_exactly_the_later_near_duplicates(
    spark, monkeypatch, threshold, all_crowded
):
    if all_crowded:
        monkeypatch.setattr(line_dedup, "_CROWD", 0)
    long_line = [f"w{n}" for n in range(20_000)]
    edge_rows = [(500, "a b c d\na b c d e\n\nb c d e f"), (501, " ".join(long_line))]
    edge_rows += [
        (502, " ".join(long_line[4000:])),
        (503, " ".join(long_line[:11_999])),
    ]
    edge_rows += [
        (504, "p q\n  p  q \np\vq\r\n\fq\tp\np\u00a0q"),
        (505, "x y"),
        (None, "z\nx y\nx y"),
    ]
    docs = documents(spark, [*make_near_duplicate_lines(), *edge_rows, *EDGE_CASE_ROWS])
    deduped_df = line_dedup.dedup_lines(docs, float(threshold), rarity_bits=8)
    assert set(deduped_df.columns) >= set(docs.columns)
    actual = deduped_df.select("doc_id", "text", "clean_text", "removed_lines")
    assert_same_rows(actual, brute_force_dedup(docs, Fraction(threshold)))


def test_large_near_duplicate_cluster_avoids_all_pairs_join_and_python_udfs(
    spark, staged_tables
):
    rng = random.Random(0)
    base_words = [f"w{n}" for n in range(45)]
    edits = {n: [f"x{n}-{edit}" for edit in range(n % 5)] for n in range(3000)}
    rows = [
        (n, " ".join(rng.sample(base_words, 45 - len(new_words)) + new_words))
        for n, new_words in edits.items()
    ]
    deduped_df = line_dedup.dedup_lines(documents(spark, rows), rarity_bits=12)
    assert sorted_rows(deduped_df.filter("clean_text != ''").select("doc_id")) == [(0,)]
    assert max(row_count for _, row_count, _ in staged_tables) < 10 * 3000
    plans = "".join(plan for *_, plan in staged_tables) + explain_plan(deduped_df)
    assert not any(
        name in plans for name in ("Python", "InArrow", "NestedLoop", "Cartesian")
    )
    # The rarity lookup table must stay a constant in the plan, never a column on every row.
    assert "levels#" not in plans


def test_query_matches_reference_sql(spark, small):
    docs = read_corpus(spark, small).toArrow()
    assert_matches_sql(
        queries.line_dedup(spark, small), queries_sql.LINE_DEDUP, documents=docs
    )
