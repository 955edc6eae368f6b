"""Test the toxicity and quality classifiers on held-out texts, and their underlying algorithms."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.documents import EDGE_CASE_ROWS, documents, generate_text, words
from towerline.llm import queries
from towerline.llm.corpus import read_corpus
from towerline.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    score_quality,
)
from towerline.llm.toxicity import fit_toxicity_model, kneser_ney, score_toxicity
from towerline.llm.training import Calibration, sample_labelled_docs

LABELS_SCHEMA = "doc_id bigint, label int"


def fit_classifier(spark, fit, texts: list[str], labels: list[int]):
    edge_labels = [(None, 1), (9001, 1), (9005, None), (9006, 0), (9006, 0), (12345, 1)]
    docs = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    return fit(docs, make_df(spark, LABELS_SCHEMA, [*enumerate(labels), *edge_labels]))


def score_texts(spark, score, model, texts: list[str]) -> list[float]:
    rows = score(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), model
    ).collect()
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}
    return [row.score for row in rows[: len(texts)]]


def test_kneser_ney_matches_hand_computed_values():
    counts = np.array([[[3, 1], [0, 1]], [[0, 0], [2, 0]]], float)
    probabilities = kneser_ney(counts, discount=0.5)
    # Continuation counts for the two words: (2, 2) pooled, (1, 2) in class 0 and (1, 0) in class 1.
    assert probabilities[0, 0] == pytest.approx([2.5 / 4 + 1 / 12, 0.5 / 4 + 1 / 6])
    assert probabilities[1, 0] == pytest.approx([0.75, 0.25])
    assert probabilities.sum(axis=2) == pytest.approx(np.ones((2, 2)))


def test_toxicity_detects_words_stems_and_bigrams(spark):
    def make_insult(n: int) -> str:
        return ["blorf", f"zyxx{words(n, 1)[0]}", "sod off"][n % 3]

    texts = [
        f"ka sod ka off {generate_text(n, 40)} {make_insult(n) if n < 60 else ''}"
        for n in range(200)
    ]
    model = fit_classifier(
        spark, fit_toxicity_model, texts, [int(n < 60) for n in range(200)]
    )
    unseen_texts = [
        f"{generate_text('x', 40)} {suffix}"
        for suffix in ("BLORF!", "zyxxqq", "sod off", "off ka sod")
    ]
    long_text = f"{generate_text('long', 100_000)} {'ka blorf ' * 5000}"
    scores = score_texts(
        spark, score_toxicity, model, [*unseen_texts, long_text, "blorf " * 300]
    )
    assert [score > 0.3 for score in scores] == [True, True, True, False, True, True]


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3))
    signs = np.sign(points[:, 0] + rng.normal(0.3, 0.5, 60))

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + np.maximum(1 - signs * (points @ params[:3] + params[3]), 0).sum()
        )

    solution = np.append(
        *dual_coordinate_descent([(np.arange(3), p) for p in points], signs, 3, 1.0)
    )
    min_perturbed_loss = min(
        objective(solution + step) for step in rng.normal(0, 0.05, (3000, 4))
    )
    assert objective(solution) <= 1.005 * min_perturbed_loss


def test_quality_model_generalizes_to_unseen_words(spark):
    def make_low_quality_text(n: int, language: str = "aa") -> str:
        tokens = words(n, 30, language)
        return [" | ".join(tokens), "!! ".join(tokens).upper(), f"{tokens[0]} " * 30][
            n % 3
        ]

    texts = [
        make_low_quality_text(n) if n < 45 else generate_text(n, 60) for n in range(150)
    ]
    model = fit_classifier(
        spark, fit_quality_model, texts, [int(n >= 45) for n in range(150)]
    )
    unseen_texts = [
        *(make_low_quality_text(n, "bb") for n in range(3)),
        generate_text("x", 60),
        generate_text("long", 100_000),
    ]
    scores = score_texts(spark, score_quality, model, unseen_texts)
    assert [score > 0.7 for score in scores] == [False, False, False, True, True]


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_toxicity_model, score_toxicity), (fit_quality_model, score_quality)],
)
def test_single_class_training_returns_smoothed_prior(spark, fit, score):
    model = fit_classifier(
        spark, fit, [generate_text(1, 9), generate_text(2, 9)], [0, 0]
    )
    assert score_texts(spark, score, model, ["any text"]) == [pytest.approx(1 / 5)]


def test_calibration_recovers_logistic_curve():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 0.01, 20_000)
    fitted = Calibration.fit(
        margins, 1 * (rng.random(20_000) < Calibration(200, -1)(margins))
    )
    assert (fitted.slope, fitted.offset) == pytest.approx((200, -1), rel=0.06)


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = documents(spark, [(n, generate_text(min(n, 60), 20)) for n in range(100)])
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    assert_same_rows(
        sample_labelled_docs(docs, labels).select("doc_id"), zip(range(61))
    )
    sample = sample_labelled_docs(
        docs, labels, max_examples=50, max_bytes=1500
    ).collect()
    assert 0 < sum(len(row.text) for row in sample) < 2 * 1500


@pytest.mark.parametrize(
    ("query", "label", "least_f1"),
    [(queries.toxicity, "toxic", 0.75), (queries.quality_classifier, "quality", 0.98)],
)
def test_held_out_f1_score(spark, medium, query, label, least_f1):
    rows = (
        query(spark, medium)
        .join(read_corpus(spark, medium, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    pairs = [(row[label], row.predicted) for row in rows if row.held_out]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= least_f1
