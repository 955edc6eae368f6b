"""Test language identification on held-out texts, and its Viterbi decoder against a reference."""

import numpy as np
import pytest

from tests.building import make_df
from tests.llm.documents import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from towerline.llm import queries
from towerline.llm.corpus import read_corpus
from towerline.llm.language_id import (
    viterbi_decode,
    fit_language_model,
    identify_language,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 200, lang), lang) for lang in SYLLABLES for n in range(10)
    ]
    rows += [(None, "aa"), ("", "aa"), (generate_text(0, 50, "bb"), None)]
    return fit_language_model(make_df(spark, "text string, lang string", rows))


@pytest.mark.parametrize("seed", range(12))
def test_blockwise_viterbi_finds_optimal_path(seed):
    rng = np.random.default_rng(seed)
    length = rng.integers(1, 700)
    n_labels = rng.integers(1, 5)
    scores = -rng.integers(0, 9, (n_labels, length)) * (rng.random(length) < seed / 11)
    penalties = rng.choice([0, 30], length, p=[0.01, 0.99])
    best_scores = np.zeros(n_labels)
    for word_scores, penalty in zip(scores.T, penalties, strict=True):
        best_scores = np.maximum(
            best_scores + word_scores, (best_scores + word_scores).max() - penalty
        )
    path = viterbi_decode(scores, penalties)
    transition_cost = penalties[:-1][np.diff(path) != 0].sum()
    assert scores[path, np.arange(length)].sum() - transition_cost == best_scores.max()


def test_spans_split_on_language_change_but_not_on_single_loanword(spark, model):
    aa_text = "karomi senpol tuvano " * 9
    bb_text = "schweiung berach grodix " * 3
    texts = [
        aa_text + bb_text,
        f"{aa_text}schweiung {aa_text}",
        f"{aa_text}даникоту",
        "γειά σου κόσμε",
    ]
    mixed, loanword, other_script, unknown = identify_language(
        documents(spark, enumerate(texts)), model
    ).collect()
    boundary = len(aa_text)
    end = len(aa_text + bb_text) - 1
    assert list(map(tuple, mixed.spans)) == [
        (0, boundary - 1, "aa"),
        (boundary, end, "bb"),
    ]
    assert (mixed.lang_pred, mixed.score) == ("aa", pytest.approx(162 / (162 + 63)))
    assert [span.lang for span in loanword.spans] == ["aa"]
    assert [span.lang for span in other_script.spans] == ["aa", "cc"]
    assert (unknown.lang_pred, unknown.score, unknown.spans[0].lang) == ("aa", 0, "und")


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    long_text = (
        f"{generate_text('long', 2000)} {generate_text('longer', 200_000, 'bb')}"
    )
    rows = identify_language(
        documents(spark, [(1, long_text), *EDGE_CASE_ROWS]), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and rows[0].lang_pred == "bb"
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter and 0 <= row.score <= has_letter


def test_predicts_undetermined_without_labelled_examples(spark):
    model = fit_language_model(
        make_df(spark, "text string, lang string", [("word", None)])
    )
    row = identify_language(documents(spark, [(1, "word")]), model).first()
    assert (row.lang_pred, row.score) == ("und", 0)


def test_held_out_accuracy(spark, medium):
    predictions_df = queries.language_id(spark, medium).join(
        read_corpus(spark, medium), "doc_id"
    )
    rows = predictions_df.filter("held_out").select("lang", "lang_pred").collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows) > 0
