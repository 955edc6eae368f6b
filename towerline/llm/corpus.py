"""Corpus table schemas and column helpers shared by the operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.scratch import StagingScope, as_lookup, staging_scope
from towerline.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
ASCII_SPACE = r"\x20\x09-\x0D"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def document_key() -> Column:
    """Return the join and sort key of a document: a struct of its id and its text hash.

    Using a struct keeps joins null-safe on the id. Documents with a null id sort first.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    struct_col = unique_column_name(df, "result")
    df = df.withColumn(struct_col, result)
    fields = df.schema[struct_col].dataType.fieldNames()
    return df.drop(*fields).select("*", f"{struct_col}.*").drop(struct_col)


def join_doc_results(
    docs: DataFrame,
    doc_results: DataFrame,
    result: Callable[[Column], Column],
    key_func: Callable[[], Column] = document_key,
) -> DataFrame:
    """Left-join ``doc_results``, which has at most one row per ``doc`` key, to the documents.

    ``result`` takes the matched row as a struct (null if unmatched) and returns a struct of columns
    to add. The texts are not shuffled as long as ``doc_results`` is small enough to broadcast.
    """
    key_col = unique_column_name(docs, "key")
    match_col = unique_column_name(docs, "found")
    value_cols = [name for name in doc_results.columns if name != "doc"]
    lookup_df = as_lookup(
        doc_results.select(
            F.col("doc").alias(key_col), F.struct(*value_cols).alias(match_col)
        )
    )
    joined_df = docs.withColumn(key_col, key_func()).join(lookup_df, key_col, "left")
    return with_struct_fields(joined_df, result(F.col(match_col))).drop(
        key_col, match_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array functions use it per element."""
    # Aggregating an empty array passes the initial value straight to the finish function and,
    # unlike ``transform``, makes no copy.
    empty_array = F.array().cast("array<int>")
    return F.aggregate(
        empty_array, value, lambda start, _: start, lambda bound: body(bound)
    )


def split_on_whitespace(line: Column) -> Column:
    """Split a line into words on ASCII whitespace. The line must not contain line feeds."""
    # Most lines have only single spaces, and splitting on a literal is much faster than a regex.
    separator_checks = (line.contains(sep) for sep in ("  ", *"\t\v\f\r"))
    needs_regex = reduce(
        or_, separator_checks, (line == "") | line.startswith(" ") | line.endswith(" ")
    )
    words = F.regexp_extract_all(line, F.lit(f"[^{ASCII_SPACE}]++"), 0)
    return F.when(needs_regex, words).otherwise(F.split(line, " "))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open (``start``, ``end``) spans, in ascending order."""

    def merge(bounds: Column) -> Column:
        def is_run_start(index: Column) -> Column:
            has_gap = F.get(bounds, index)["start"] > F.get(bounds, index - 1)["end"]
            return F.coalesce(has_gap, F.lit(True))

        starts = F.filter(bounds, lambda _, index: is_run_start(index))["start"]
        ends = F.filter(bounds, lambda _, index: is_run_start(index + 1))["end"]
        return F.zip_with(starts, ends, span)

    return let(
        F.zip_with(F.sort_array(spans["start"]), F.sort_array(spans["end"]), span),
        merge,
    )


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[StagingScope]:
    """Open a staging scope in which Spark deletes each step's shuffle files once it is materialised.

    A multi-step operator then needs disk space only for its largest step, not for all steps at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with staging_scope() as scope:
            yield scope
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
