"""Union, reshaping and deduplication operators.

Every grouping operator reduces each input partition before the shuffle, so a skewed key sends
only a few rows per partition to its task.
"""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerline.functions.columns import ColumnOrName, as_column
from towerline.operators.cleaning import drop_null_rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[Hashable, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, recording each row's source in ``tag_col``."""
    return union_all(
        df.withColumn(tag_col, F.lit(source)) for source, df in dfs.items()
    )


def restrict_to_keys(df: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left semi join to ``wanted``. Duplicate keys in ``wanted`` don't duplicate rows."""
    return df.join(wanted.select(*on), list(on), "left_semi")


def merge_rows_by_max(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per fully non-null key, with the maximum of every other column.

    This deduplicates redelivered rows and merges unioned tables that populate different columns.
    """
    agg_exprs = [F.max(name).alias(name) for name in df.columns if name not in keys]
    return drop_null_rows(df, keys).groupBy(*keys).agg(*agg_exprs)


def deduplicate_then_select(
    df: DataFrame, columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Drop exact duplicates, then select. Rows that differ only in unselected columns are kept."""
    return df.distinct().select(*columns)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``rank_col``.

    For a count up to 1,000, Spark plans a window group limit that also runs before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= count
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ascending ``order_by`` order, nulls last."""
    sort_exprs = [F.asc_nulls_last(name) for name in order_by]
    return top_n_per_group(df, keys, sort_exprs, 1, "_place").drop("_place")


def drop_duplicated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the rows whose key occurs exactly once."""
    agg_exprs = [F.first(name).alias(name) for name in df.columns if name not in keys]
    counted = df.groupBy(*keys).agg(F.count("*").alias("_rows"), *agg_exprs)
    return counted.filter(F.col("_rows") == 1).select(*df.columns)


def unpivot_measures(
    df: DataFrame,
    id_cols: Sequence[str],
    measures: Mapping[str, ColumnOrName],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per non-null measure, named in ``label_col``. Preserves partitioning."""
    structs = [
        F.struct(F.lit(name).alias(label_col), as_column(measure).alias(value_col))
        for name, measure in measures.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*structs))).filter(
        F.col(value_col).isNotNull()
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col(count_col).cast("int")))
    return df.withColumn("_copy", copies).drop("_copy", count_col)


def sort_report(df: DataFrame, period_col: str, keys: Sequence[str]) -> DataFrame:
    """Sort by period, then by keys with nulls last, so that subtotals follow their detail rows."""
    return df.orderBy(period_col, *(F.asc_nulls_last(name) for name in keys))
