"""Queries that run each operator on a folder's full ``documents`` table with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.llm import bpe
from towerline.llm.corpus import read_corpus
from towerline.llm.decontamination import flag_contamination
from towerline.llm.language_id import fit_language_model, identify_language
from towerline.llm.line_dedup import dedup_lines
from towerline.llm.lm_scoring import fit_contrastive_models, score_cross_entropy
from towerline.llm.quality_classifier import fit_quality_model, score_quality
from towerline.llm.quality_rules import clean_lines
from towerline.llm.simhash import group_near_duplicates
from towerline.llm.substring_dedup import remove_duplicate_substrings
from towerline.llm.toxicity import fit_toxicity_model, score_toxicity
from towerline.scratch import as_lookup

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOXIC_FROM = 0.3
GOOD_FROM = 0.7


def held_out() -> Column:
    """Return a predicate for the 25% of ids held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def load_vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual BPE rank file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(Path(folder or os.environ["TOKENIZER_DIR"]) / RANK_FILE)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that have a Jaccard similarity of at least 0.8 with an earlier line."""
    n_removed = F.size("removed_lines").alias("n_removed")
    deduped = dedup_lines(read_corpus(spark, folder))
    return deduped.select("doc_id", "n_lines", n_removed, "removed_lines", "clean_text")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language spans, fitting on the training split."""
    docs = read_corpus(spark, folder).withColumn("held_out", held_out())
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "spans")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, fitting on the training split."""
    docs = read_corpus(spark, folder)
    model = fit_toxicity_model(docs, _load_training_labels(spark, folder, "toxic"))
    return _select_predictions(score_toxicity(docs, model), TOXIC_FROM)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, fitting on the training split."""
    docs = read_corpus(spark, folder)
    model = fit_quality_model(docs, _load_training_labels(spark, folder, "quality"))
    return _select_predictions(score_quality(docs, model), GOOD_FROM)


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that overlap ``benchmark`` and return the matching item ids and spans."""
    benchmark = read_corpus(spark, folder, "benchmark")
    flagged = flag_contamination(read_corpus(spark, folder), benchmark)
    n_overlap_words = _total_span_length("overlaps").alias("n_overlap_words")
    return flagged.select(
        "doc_id", "contaminated", n_overlap_words, "item_ids", "overlaps"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules and return word statistics, removed lines and the ``kept`` flag."""
    return clean_lines(read_corpus(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "removed_share",
        "removed_lines",
    )


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's cross-entropy under a high-quality LM relative to a full-corpus LM."""
    docs = read_corpus(spark, folder)
    positive_labels = _load_training_labels(spark, folder, "quality").filter(
        F.col("label") == 1
    )
    target_docs = docs.join(
        as_lookup(positive_labels.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    return score_cross_entropy(docs, fit_contrastive_models(target_docs, docs))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes and return counts and a hash of the kept bytes."""
    return remove_duplicate_substrings(read_corpus(spark, folder)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        _total_span_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded bytes."""
    vocabulary = load_vocabulary()
    return bpe.encode(read_corpus(spark, folder), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group (edges at Hamming distance <= 3)."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    groups = group_near_duplicates(read_corpus(spark, folder))
    return groups.select("doc_id", fingerprint_hex, "component_id")


def _load_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    labels = read_corpus(spark, folder, "labels").filter(~held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "margin"
    )


def _total_span_length(spans: str) -> Column:
    """Sum the lengths of an array of non-overlapping spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])
