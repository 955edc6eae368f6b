"""Optimizations for expensive per-row operations, such as regular expressions and decoding."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerline.functions.columns import quoted
from towerline.scratch import as_lookup


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so that downstream filters don't re-evaluate derived columns.

    Spark pushes a filter below a projection by inlining the column's full expression at every
    reference. It can't push down a filter on generator output, so the columns go through ``inline``.
    """
    other_cols = [quoted(name) for name in df.columns if name not in columns]
    return df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(map(quoted, columns))})))"
    )


def apply_per_distinct_value(
    df: DataFrame, column: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` once per distinct value of ``column`` and join the results back.

    Equivalent to ``transform(df)`` if it adds columns or filters rows based only on ``column``.
    This saves work for values such as file and cell names, which repeat in thousands of records.
    """
    lookup = transform(with_pushdown_barrier(df.select(column).distinct(), column))
    lookup = as_lookup(lookup.withColumnRenamed(column, "_value"))
    return df.join(lookup, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a batch scan to the default parallelism if it would use at most half the cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism)
