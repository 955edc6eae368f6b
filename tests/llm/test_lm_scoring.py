"""Test cross-entropy difference scoring against pure-Python reference models."""

import re
from collections import Counter
from itertools import batched, pairwise
from math import log

import pytest

from tests.comparing import sorted_rows
from tests.llm.documents import EDGE_CASE_ROWS, documents, generate_text
from towerline.llm.lm_scoring import fit_contrastive_models, score_cross_entropy


def split(text: str | None) -> list[str]:
    return re.findall(r"[漢字]|[^\W_]+", (text or "").lower())


class ReferenceBigramModel:
    def __init__(self, texts: list[str], vocabulary: set[str]) -> None:
        self.vocabulary = vocabulary
        self.pairs = Counter(pair for text in texts for pair in self.bigrams(text))
        self.seen = Counter(context for context, _ in self.pairs.elements())
        self.followers = Counter(context for context, _ in self.pairs)
        self.total = self.seen.total() + len(vocabulary) + 2

    def bigrams(self, text: str | None) -> list[tuple]:
        return list(
            pairwise(
                ["", *(w if w in self.vocabulary else "?" for w in split(text)), ""]
            )
        )

    def probability(self, context: str, token: str) -> float:
        unigram_prob = (self.seen[token] + 1) / self.total
        if not self.seen[context]:
            return unigram_prob
        discounted_count = max(self.pairs[context, token] - 1, 0)
        return (discounted_count + self.followers[context] * unigram_prob) / self.seen[
            context
        ]

    def loss(self, text: str | None) -> float:
        bigrams = self.bigrams(text)
        return -sum(log(self.probability(*pair)) for pair in bigrams) / len(bigrams)


def test_sharded_models_match_reference_scores(spark):
    target = [(n, generate_text(n, 150)) for n in range(20)]
    background = [
        *target[:5],
        *((n, generate_text(n, 150, "bb")) for n in range(20, 40)),
        *EDGE_CASE_ROWS,
    ]
    eval_rows = [
        (50, generate_text("new", 100)),
        (51, generate_text("new", 100_000, "bb")),
        *background,
    ]
    models = fit_contrastive_models(
        documents(spark, target), documents(spark, background), shard_bytes=20_000
    )
    actual = sorted_rows(score_cross_entropy(documents(spark, eval_rows), models))

    counts = Counter(word for _, text in target for word in split(text))
    vocabulary = {word for word, count in counts.items() if count > 1}
    reference_models = [
        ReferenceBigramModel([text for _, text in rows], vocabulary)
        for rows in (target, background)
    ]
    assert sum(
        reference_models[0].probability("ka", w) for w in [*vocabulary, "", "?"]
    ) == pytest.approx(1)
    losses = [
        (n, len(split(text)) + 1, *(m.loss(text) for m in reference_models))
        for n, text in eval_rows
    ]
    expected = sorted_rows((*row, row[2] - row[3]) for row in losses)
    assert (
        actual == [pytest.approx(row, abs=1e-5) for row in expected]
        and models.shard_count > 1
    )
    scores = {row[0]: row[-1] for row in actual}
    assert scores[50] < 0 < scores[51]


def test_large_vocabulary_assigns_unique_token_to_each_recurring_word(spark):
    # Synthetic vocabulary with more words than 16-bit token ids can represent.
    vocabulary = [f"w{n}" for n in range(70_000)]
    texts = [" ".join(words) for words in batched(vocabulary, 500)]
    reversed_texts = [" ".join(words) for words in batched(reversed(vocabulary), 700)]
    target = list(enumerate([*texts, *texts, *texts[::3], "once"]))
    background = list(
        enumerate([*texts[::2], *reversed_texts, *reversed_texts[::2], "once w1 never"])
    )
    docs = documents(spark, background)
    models = fit_contrastive_models(documents(spark, target), docs, shard_bytes=400_000)
    actual = sorted_rows(score_cross_entropy(docs, models))

    corpora = ([text for _, text in rows] for rows in (target, background))
    reference_models = [
        ReferenceBigramModel(corpus, set(vocabulary)) for corpus in corpora
    ]
    losses = [
        (n, len(split(text)) + 1, *(m.loss(text) for m in reference_models))
        for n, text in background
    ]
    expected = sorted_rows((*row, row[2] - row[3]) for row in losses)
    assert (
        actual == [pytest.approx(row, abs=1e-5) for row in expected]
        and models.shard_count > 1
    )


def test_texts_without_words_are_scored_on_end_token_only(spark):
    docs = documents(spark, [(1, None), (2, "...")])
    scored_df = score_cross_entropy(docs, fit_contrastive_models(docs, docs))
    loss = ReferenceBigramModel([None, "..."], set()).loss(None)
    assert sorted_rows(scored_df) == [
        pytest.approx((n, 1, loss, loss, 0), abs=1e-5) for n in (1, 2)
    ]


def test_empty_training_data_gives_zero_cross_entropy_difference(spark):
    docs = documents(spark, [(1, "some words")])
    scored_df = score_cross_entropy(
        docs, fit_contrastive_models(docs.limit(0), docs.limit(0))
    )
    assert sorted_rows(scored_df) == [pytest.approx((1, 3, log(2), log(2), 0))]
