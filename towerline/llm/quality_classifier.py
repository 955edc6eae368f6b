"""NBSVM text quality classifier: an SVM with naive Bayes features (Wang and Manning, 2012).

Each text is represented as binary hashed n-gram features. Each feature is scaled by its log-count
ratio between the classes, and a linear SVM with hinge loss is trained on the resulting vectors by
dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from towerline.llm.batches import (
    chain_hashes,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
    make_text_udf,
    value_counts,
)
from towerline.llm.corpus import with_struct_fields, workspace
from towerline.llm.training import (
    MAX_EXAMPLE_BYTES,
    MAX_EXAMPLES,
    Calibration,
    sample_labelled_docs,
)
from towerline.llm.words import SYMBOL, Words, build_char_table, words_and_symbols

FEATURE_BITS = 20
FEATURES = 1 << FEATURE_BITS
CALIBRATION_FOLDS = 3
# Convergence tolerance: stop when no example violates its optimality condition by more than this.
TOLERANCE = 0.02
# Maximum passage length. Very long texts saturate the feature space, so they are scored by passage.
PASSAGE_TOKENS = 1024

_REPEATED_WORD_FLAG = 1 << 8

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LinearClassifier:
    """Linear model over binary features that are scaled by ``ratios`` and then L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: pa.ListArray) -> np.ndarray:
        row_ids = features.value_parent_indices().to_numpy()
        indices = features.flatten().to_numpy()
        ratios = self.ratios.take(indices)
        dot_products = np.bincount(
            row_ids, ratios * self.weights.take(indices), len(features)
        )
        norms = np.sqrt(np.bincount(row_ids, ratios * ratios, len(features)))
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


@dataclass(frozen=True)
class QualityModel:
    separator: LinearClassifier
    calibration: Calibration


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    cost: float = 1.0,
) -> QualityModel:
    """Train a quality model on the documents in ``labels`` (``doc_id``, ``label``; 1 is good).

    Spark draws a bounded sample with ``training.sample_labelled_docs`` and extracts its features.
    The solver is sequential and runs on the driver using only those features. ``cost`` is the SVM
    C parameter, which trades off hinge loss against L2 regularisation. Scores are calibrated on
    cross-validated margins. If either class has no examples, every text with at least one token
    gets the smoothed positive rate as its score.
    """
    with workspace(docs.sparkSession):
        examples = sample_labelled_docs(docs, labels, max_examples, max_bytes)
        features_col = make_text_udf(_extract_text_features, "array<int>")(
            "text"
        ).alias("features")
        sample = (
            examples.select("doc_id", "label", features_col).toArrow().sort_by("doc_id")
        )
    features = sample["features"].combine_chunks()
    targets = sample["label"].to_numpy()
    classifier = _fit_classifier(features, targets, cost)
    margins = np.zeros(len(targets))
    # Stratify the folds: round-robin assignment in label order preserves the class balance.
    folds = np.argsort(np.argsort(targets, kind="stable")) % CALIBRATION_FOLDS
    for fold in range(CALIBRATION_FOLDS):
        val_mask = folds == fold
        fold_classifier = _fit_classifier(
            features.filter(~val_mask), targets[~val_mask], cost
        )
        margins[val_mask] = fold_classifier.margins(features.filter(val_mask))
    return QualityModel(classifier, Calibration.fit(margins, targets))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``margin`` (positive for good texts) and ``score``, its calibrated probability.

    Reads only the text column and requires no shuffle. Long texts are split into equal-length
    passages and get the mean passage margin. Whitespace-only texts score 0.
    """
    score_udf = make_text_udf(partial(_score, model), "margin double, score double")
    return with_struct_fields(docs, score_udf("text"))


def dual_coordinate_descent(
    vectors: Sequence[SparseVector], signs: np.ndarray, num_features: int, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``(|w|^2 + b^2) / 2 + cost * total hinge loss``.

    Each vector is an ``(indices, values)`` pair with distinct indices below ``num_features``.
    ``signs`` holds the class labels as -1 or 1.
    """
    weights, bias = np.zeros(num_features), 0.0
    alphas = np.zeros(len(vectors))
    hessian_diag = [1 + values @ values for _, values in vectors]
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > TOLERANCE:
        max_violation = 0.0
        for i in rng.permutation(len(vectors)):
            indices, values = vectors[i]
            gradient = signs[i] * (weights.take(indices) @ values + bias) - 1
            step = min(max(alphas[i] - gradient / hessian_diag[i], 0), cost) - alphas[i]
            if step:
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
                alphas[i] += step
                weights[indices] += step * signs[i] * values
                bias += step * signs[i]
    return weights, bias


def _log_count_ratios(features: pa.ListArray, targets: np.ndarray) -> np.ndarray:
    """Compute the naive Bayes log-count ratio of each feature.

    Smoothing is proportional to each class's total count, so an unseen n-gram gets ratio 0.
    """
    class_freqs = []
    for label in (0, 1):
        indices = features.filter(targets == label).flatten().to_numpy()
        class_freqs.append(
            np.bincount(indices, minlength=FEATURES) / max(len(indices), 1)
        )
    smoothing = 2 / max(len(features.flatten()), 1)
    return np.log((class_freqs[1] + smoothing) / (class_freqs[0] + smoothing)).astype(
        np.float32
    )


def _fit_classifier(
    features: pa.ListArray, targets: np.ndarray, cost: float
) -> LinearClassifier:
    ratios = _log_count_ratios(features, targets)
    vectors = []
    for example in features:
        indices = example.values.to_numpy()
        values = ratios.take(indices)
        vectors.append((indices, values / (np.linalg.norm(values) or 1)))
    weights, bias = dual_coordinate_descent(vectors, 2 * targets - 1, FEATURES, cost)
    return LinearClassifier(ratios, weights.astype(np.float32), float(bias))


def _char_case_code(char: str) -> int:
    return char.islower() + 2 * char.isupper() + 3 * char.isdigit()


def _extract_text_features(texts: list[bytes]) -> pa.ListArray:
    words = Words.split(texts, words_and_symbols)
    return _extract_passage_features(words, words.text, len(texts))


def _extract_passage_features(
    words: Words, passage_ids: np.ndarray, num_passages: int
) -> pa.ListArray:
    """Extract hashed token unigrams and bigrams and word-shape bigrams and trigrams per passage.

    A word's shape encodes the case of its first and last characters and whether it repeats the
    previous word. Punctuation uses the token itself as its shape. Shape features generalise to
    out-of-vocabulary words.
    """
    tokens = words.hashes()
    prev_tokens = words.previous(tokens, 0)
    boundary_chars = words.codes.take([words.starts, words.ends - 1])
    first_case, last_case = build_char_table(
        boundary_chars.ravel(), _char_case_code
    ).take(boundary_chars)
    word_shapes = (
        1 + 8 * first_case + last_case + _REPEATED_WORD_FLAG * (tokens == prev_tokens)
    ).view(np.uint64)
    shapes = np.where(words.kinds == SYMBOL, tokens, word_shapes)
    shape_bigrams = chain_hashes(words.previous(shapes, 0), shapes)
    shape_trigrams = chain_hashes(words.previous(shape_bigrams, 0), shapes)
    ngrams = np.stack(
        [tokens, chain_hashes(prev_tokens, tokens), shape_bigrams, shape_trigrams]
    )
    packed_keys = (passage_ids << FEATURE_BITS) | (ngrams & (FEATURES - 1)).view(
        np.int64
    )
    distinct_keys, _ = value_counts(packed_keys.ravel())
    sizes = np.bincount(distinct_keys >> FEATURE_BITS, minlength=num_passages)
    return to_list_array((distinct_keys & (FEATURES - 1)).astype(np.int32), sizes)


def _score(model: QualityModel, texts: list[bytes]) -> pa.StructArray:
    words = Words.split(texts, words_and_symbols)
    passage_counts = words.counts // PASSAGE_TOKENS + 1
    passage_offsets = sizes_to_offsets(passage_counts)
    text_ids = words.text
    positions = np.arange(len(text_ids)) - sizes_to_offsets(words.counts)[text_ids]
    passage_ids = (
        passage_offsets[text_ids]
        + positions * passage_counts[text_ids] // words.counts[text_ids]
    )
    features = _extract_passage_features(words, passage_ids, passage_offsets[-1])
    margin = (
        np.add.reduceat(model.separator.margins(features), passage_offsets[:-1])
        / passage_counts
    )
    return to_struct_array(
        margin=margin, score=np.where(words.counts, model.calibration(margin), 0.0)
    )
