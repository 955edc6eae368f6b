"""Training-data pipeline: filter, deduplicate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns,
whatever their names. Any column may contain nulls, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.llm import bpe
from towerline.llm.corpus import read_corpus
from towerline.llm.decontamination import flag_contamination
from towerline.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_language,
)
from towerline.llm.line_dedup import dedup_lines
from towerline.llm.queries import load_vocabulary
from towerline.llm.simhash import drop_near_duplicates
from towerline.scratch import staged, staging_scope

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages that ``docs`` is labelled with.

    Null, empty and letterless texts are dropped, as is every row if none has a ``lang`` to train on.
    A row's own ``lang`` is not used to filter it and is left unchanged.
    """
    predictions_df = identify_language(_pack_columns(docs), fit_language_model(docs))
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unpack_columns(predictions_df.filter(is_known_language), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents with no lines left.

    ``n_chars`` is recomputed. Texts that had no words, including nulls, pass through unchanged.
    """
    deduped_df = dedup_lines(_pack_columns(docs))
    all_lines_removed = (F.col("n_lines") > 0) & (
        F.size("removed_lines") == F.col("n_lines")
    )
    cleaned_df = _unpack_columns(
        deduped_df.filter(~all_lines_removed).withColumn("text", F.col("clean_text")),
        docs,
    )
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and SimHash near-duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    flagged_df = flag_contamination(
        _pack_columns(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged_df.filter(~F.col("contaminated")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens`` per row. A null or empty text has no tokens."""
    encoded_df = bpe.encode(docs, load_vocabulary())
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor
    recomputes at most part of one stage. Only the final output is retained.
    """
    docs = read_corpus(spark, sf_dir)
    with staging_scope() as pipeline_scope:
        for stage_index, (_, stage) in enumerate(STAGES):
            with staging_scope() as stage_scope:
                output_df = stage_scope.keep(staged(stage(spark, docs, sf_dir)))
            if stage_index:
                pipeline_scope.release(docs)
            docs = output_df
        return pipeline_scope.keep(docs)


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack the non-text columns into a struct so operator outputs cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _unpack_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    columns = (
        name if name == "text" else F.col("others")[name]
        for name in original_df.columns
    )
    return packed_df.select(*columns).toDF(*original_df.columns)
