"""Size-bounded training data sampling and probability calibration for classifier margins."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline.llm.batches import chain_hashes, make_text_udf
from towerline.llm.words import Words, words_and_symbols
from towerline.operators.combine import keep_first
from towerline.scratch import staged

MAX_EXAMPLES = 10_000
MAX_EXAMPLE_BYTES = 64 << 20

_HASH_BUCKETS = 1 << 52
_NEWTON_STEPS = 100


def in_hash_sample(fraction: Column | float, *key_cols: str) -> Column:
    """Return a predicate that deterministically samples about ``fraction`` of ``key_cols`` values."""
    return (
        F.pmod(F.xxhash64(F.lit("draw"), *key_cols), F.lit(_HASH_BUCKETS))
        < F.lit(fraction) * _HASH_BUCKETS
    )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents, capped at roughly ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Other labels, null ids and null texts are
    dropped, and an id with both labels counts as 1. Near-duplicates with the same label are
    deduplicated, so the words of a heavily duplicated text don't appear predictive of its class.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull())
    examples = keep_first(
        texts.join(F.broadcast(sampled_labels), "doc_id"), ["doc_id"], ["text"]
    )
    with_minhash = examples.withColumn(
        "family", make_text_udf(_min_shingle_hash, "bigint")("text")
    )
    sample = staged(keep_first(with_minhash, ["family", "label"], ["doc_id"]))
    total_bytes = sample.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    return sample.filter(in_hash_sample(max_bytes / total_bytes, "doc_id")).select(
        "doc_id", "text", "label"
    )


def _min_shingle_hash(texts: list[bytes]) -> pa.Array:
    """Return each text's MinHash over 4-token shingles, which near-duplicates usually share."""
    words = Words.split(texts, words_and_symbols)
    unigrams = words.hashes()
    bigrams = chain_hashes(words.previous(unigrams, 0), unigrams)
    shingles = chain_hashes(
        words.previous(words.previous(bigrams, 0), 0), bigrams
    ).view(np.int64)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, words.text, shingles)
    return pa.array(min_hashes)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic function that maps a margin to the probability of label 1."""

    slope: float
    offset: float

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * margins + self.offset)))

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Self:
        """Fit by Newton's method, or use the smoothed prior if labels or margins are constant."""
        num_pos = int(labels.sum())
        num_neg = int((1 - labels).sum())
        prior_logit = float(np.log((num_pos + 1) / (num_neg + 1)))
        if not num_pos or not num_neg or np.ptp(margins) < 1e-9:
            return cls(0.0, prior_logit)
        targets = np.where(
            labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2)
        )
        features = np.column_stack([margins / margins.std(), np.ones(len(margins))])

        def loss(weights: np.ndarray) -> float:
            logits = features @ weights
            return np.sum(np.logaddexp(0, logits) - targets * logits)

        weights = np.array([0.0, prior_logit])
        for _ in range(_NEWTON_STEPS):
            probs = cls(*weights)(features[:, 0])
            hessian = (features.T * (probs * (1 - probs))) @ features + 1e-9 * np.eye(2)
            step = np.linalg.solve(hessian, features.T @ (targets - probs))
            while loss(weights + step) > loss(weights):
                step /= 2
            weights += step
            if np.abs(step).max() < 1e-8:
                break
        return cls(float(weights[0] / margins.std()), float(weights[1]))
