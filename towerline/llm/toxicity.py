"""Toxicity scoring with two Kneser-Ney bigram models, trained on toxic and non-toxic text.

A text's margin is its per-word log-likelihood ratio under the two models. Rare terms would make
that ratio noisy, so the models share backoff counts at two levels:

- Each class's continuation counts back off to the pooled counts of both classes.
- A word with no significant class association, as a unigram or in a bigram, backs off to its stem
  and then to a single out-of-vocabulary symbol. Both models use the pooled distribution of words
  within that symbol, so it cancels out of the ratio.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline.llm.batches import (
    to_struct_array,
    make_text_udf,
    iter_text_slices,
    value_counts,
)
from towerline.llm.corpus import with_struct_fields, workspace
from towerline.llm.training import (
    MAX_EXAMPLE_BYTES,
    MAX_EXAMPLES,
    Calibration,
    sample_labelled_docs,
)
from towerline.llm.words import Words
from towerline.scratch import staged

DISCOUNT = 0.75
STEM_LETTERS = 4

_OTHER, _START, _RESERVED = 0, 1, 2
_UNIGRAM_MARKER = 0
# Terms with a lower document frequency are rarely significant by chance, so don't count as tests.
_MIN_TEST_EXAMPLES = 5


@dataclass(frozen=True)
class ToxicityModel:
    """``log_ratio[v, w]`` is log P(w | v, toxic) - log P(w | v, non-toxic) for symbols v and w."""

    vocabulary: np.ndarray
    log_ratio: np.ndarray
    calibration: Calibration


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    max_vocabulary: int = 2_000,
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Training uses a bounded sample from ``training.sample_labelled_docs``. Counting runs in Spark,
    and only the bigram counts for at most ``max_vocabulary`` symbols are collected to the driver.
    If either class has no examples, every text with a word is scored with the smoothed toxic prior.
    """
    with workspace(docs.sparkSession):
        examples = sample_labelled_docs(docs, labels, max_examples, max_bytes)
        vocabulary = _select_vocabulary(examples, max_vocabulary)
        num_symbols = len(vocabulary) + _RESERVED
        partial_counts = examples.mapInArrow(
            partial(_count_bigrams, vocabulary), "cell long, count long"
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros((2, num_symbols, num_symbols), np.float32)
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
        # Contexts unseen in a class fall back to that class's out-of-vocabulary context.
        log_probs = np.log(kneser_ney(counts))
        is_seen = counts.any(axis=2, keepdims=True)
        non_toxic, toxic = np.where(is_seen, log_probs, log_probs[:, [_OTHER]])
        model = ToxicityModel(vocabulary, toxic - non_toxic, Calibration(1.0, 0.0))
        scored = (
            score_toxicity(examples, model)
            .select("doc_id", "margin", "label")
            .toArrow()
        )
    margins, classes = (
        column.to_numpy() for column in scored.sort_by("doc_id").columns[1:]
    )
    return replace(model, calibration=Calibration.fit(margins, classes))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``margin`` (nats per word in favour of toxic) and ``score``, its calibrated probability.

    Reads only the ``text`` column and requires no shuffle. Texts with no words get 0 for both.
    """
    score_udf = make_text_udf(partial(_score, model), "margin double, score double")
    return with_struct_fields(docs, score_udf("text"))


def kneser_ney(counts: np.ndarray, discount: float = DISCOUNT) -> np.ndarray:
    """Compute interpolated Kneser-Ney probabilities from ``counts[class, context, word]``."""

    def interpolate(observed: np.ndarray, backoff: np.ndarray) -> np.ndarray:
        discounted = np.maximum(observed - discount, 0) / np.maximum(
            observed.sum(axis=-1, keepdims=True), 1
        )
        backoff_mass = np.minimum(observed, discount).sum(axis=-1, keepdims=True)
        total = observed.sum(axis=-1, keepdims=True)
        return (
            discounted
            + np.where(total > 0, backoff_mass / np.maximum(total, 1), 1) * backoff
        )

    pooled_counts = (counts.sum(axis=0) > 0).sum(axis=0, dtype=counts.dtype)
    pooled_probs = interpolate(
        pooled_counts, np.full_like(pooled_counts, 1 / counts.shape[-1])
    )
    continuation_counts = (counts > 0).sum(axis=1, keepdims=True, dtype=counts.dtype)
    return interpolate(counts, interpolate(continuation_counts, pooled_probs))


def _hash_stems(words: Words) -> np.ndarray:
    """Hash each word's prefix, including the preceding separator so it differs from a short word."""
    return words.hash_between(
        words.starts - 1, np.minimum(words.starts + STEM_LETTERS, words.ends)
    )


def _extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each example's distinct words, stems and bigrams, along with its label."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            words = Words.split(texts)
            hashes = words.hashes()
            unigram_markers = np.full(2 * len(hashes), _UNIGRAM_MARKER, np.uint64)
            terms = {
                "text": np.tile(words.text, 3),
                "first": np.concatenate(
                    [unigram_markers, words.previous(hashes, _UNIGRAM_MARKER)]
                ).view(np.int64),
                "second": np.concatenate([hashes, _hash_stems(words), hashes]).view(
                    np.int64
                ),
            }
            distinct = (
                pa.table(terms).group_by(list(terms), use_threads=False).aggregate([])
            )
            label = batch["label"][rows].take(distinct["text"])
            yield from distinct.drop_columns("text").append_column(
                "label", label
            ).to_batches()


def _log_likelihood(num_toxic: Column, total: Column) -> Column:
    """Return the maximized Bernoulli log-likelihood of ``num_toxic`` positives out of ``total``."""
    parts = (
        F.when(n > 0, n * F.log(n / total)).otherwise(0)
        for n in (num_toxic, total - num_toxic)
    )
    return sum(parts)


def _select_vocabulary(examples: DataFrame, max_size: int) -> np.ndarray:
    """Return hashes of the words and stems in terms significantly associated with the label.

    Each term gets a likelihood-ratio test, with the threshold adjusted for multiple comparisons. A
    bigram is considered only if neither of its words was selected as a unigram.
    """
    total, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    term_counts = staged(
        examples.mapInArrow(_extract_terms, "first bigint, second bigint, label int")
        .groupBy("first", "second")
        .agg(F.count("*").alias("examples"), F.sum("label").alias("toxic"))
        .filter(F.col("examples") > 1)
    )
    num_tests = term_counts.filter(F.col("examples") >= _MIN_TEST_EXAMPLES).count()
    gain = (
        _log_likelihood(F.col("toxic"), F.col("examples"))
        + _log_likelihood(num_toxic - F.col("toxic"), total - F.col("examples"))
        - _log_likelihood(F.lit(num_toxic), F.lit(total))
    )
    significant = term_counts.withColumn("gain", gain).filter(
        F.col("gain") >= log(num_tests + 2)
    )

    def collect_top_words(terms: DataFrame, num_terms: int) -> list[int]:
        top_terms = terms.orderBy(F.desc("gain"), "first", "second").take(num_terms)
        return [
            word
            for row in top_terms
            for word in (row.first, row.second)
            if word != _UNIGRAM_MARKER
        ]

    is_unigram = F.col("first") == _UNIGRAM_MARKER
    words = collect_top_words(significant.filter(is_unigram), max_size)
    bigrams = significant.filter(
        ~is_unigram & ~F.col("first").isin(words) & ~F.col("second").isin(words)
    )
    words += collect_top_words(bigrams, (max_size - len(words)) // 2)
    return np.array(sorted(set(words)), np.int64).view(np.uint64)


def _encode_bigrams(vocabulary: np.ndarray, words: Words) -> np.ndarray:
    """Encode each (previous symbol, symbol) pair as a flat index into the square bigram matrix."""
    value_set = pa.array(vocabulary)
    indices = pc.coalesce(
        pc.index_in(words.hashes(), value_set),
        pc.index_in(_hash_stems(words), value_set),
    )
    symbols = (
        indices.fill_null(_OTHER - _RESERVED).to_numpy().astype(np.int64) + _RESERVED
    )
    return words.previous(symbols, _START) * (len(vocabulary) + _RESERVED) + symbols


def _count_bigrams(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            words = Words.split(texts)
            label = batch["label"][rows].to_numpy().astype(np.int64)[words.text]
            flat_indices = label * (len(vocabulary) + _RESERVED) ** 2 + _encode_bigrams(
                vocabulary, words
            )
            yield pa.record_batch(list(value_counts(flat_indices)), ["cell", "count"])


def _score(model: ToxicityModel, texts: list[bytes]) -> pa.StructArray:
    words = Words.split(texts)
    total_log_ratio = words.sum_by_text(
        model.log_ratio.take(_encode_bigrams(model.vocabulary, words))
    )
    margin = total_log_ratio / np.maximum(words.counts, 1)
    return to_struct_array(
        margin=margin, score=np.where(words.counts, model.calibration(margin), 0.0)
    )
