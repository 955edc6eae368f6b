"""Test line-level quality rules, and compare document statistics with a Python reference."""

import random
from collections import Counter

from tests.building import explain_plan
from tests.llm.documents import EDGE_CASE_ROWS, documents, generate_text
from towerline.llm.quality_rules import clean_lines

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_full_text_statistics_match_reference_without_shuffle(spark):
    rng = random.Random(0)
    parts = ["a", "b", "a b a", "é😀", "#|", "x y", "\n", "\r\n", "\t", "\v\f", "\x1c"]
    texts = [" ".join(rng.choices(parts[: 2 + n % 10], k=n // 3)) for n in range(300)]
    texts += [
        f"{generate_text('long', 150_000)}\n{generate_text('long', 300)}",
        "same " * 50_000,
    ]
    cleaned_df = clean_lines(documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]))
    assert not any(name in explain_plan(cleaned_df) for name in ("Python", "Exchange"))
    rows = cleaned_df.collect()
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    for row in rows:
        assert tuple(row[name] for name in STATISTIC_COLUMNS) == reference_statistics(
            row.text or ""
        )
        assert not (row.kept and row.base_failed)


def test_removes_failing_lines_then_rejects_documents_over_removal_threshold(spark):
    reason_by_line = {
        "Home | News | Contact": "navigation",
        "  Read more...": "navigation",
        "(c) 2025 Example. All Rights Reserved.": "boilerplate",
        "a heading without a mark": "punctuation",
        "BUY!! NOW!!": "punctuation",
        "win $$$ ### today.": "punctuation",
    }
    body = generate_text("body", 300)
    valid_line = " ".join(f"word{n:03}" for n in range(9)) + " final0."
    texts = [
        "\n".join([*reason_by_line, "", body]),
        f"{valid_line}\n{'x' * 30}",
        f"{valid_line}\n{'x' * 31}",
    ]
    trimmed, at_limit, over_limit = clean_lines(
        documents(spark, enumerate(texts))
    ).collect()
    assert list(map(tuple, trimmed.removed_lines)) == list(
        enumerate(reason_by_line.values())
    )
    assert (trimmed.clean_text, trimmed.kept) == (f"\n{body}", True)
    assert (at_limit.removed_share, at_limit.kept) == (0.3, True)
    assert (over_limit.base_failed, over_limit.kept) == (False, False)
