"""Operators on the time-ordered rows of each key.

A skewed key is never sorted in a single task. Its rows are partitioned into time blocks that are
processed independently, and a small second step handles whatever crosses the block boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order_col: str, block: Column, value: Column
) -> DataFrame:
    """Add ``previous``, the ``value`` of the key's preceding row, or null for its first row.

    ``order_col`` must be unique within a key, and ``block`` must be non-decreasing in that order.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    flagged_df = df.withColumns({"_block": block, "_value": value}).withColumns(
        {
            "previous": F.lag("_value").over(block_window),
            "_opens": F.lag(order_col).over(block_window).isNull(),
            "_closes": F.lead(order_col).over(block_window).isNull(),
        }
    )
    # The first and last rows of all blocks share one window partition, where they are adjacent.
    interior_block = F.when(~F.col("_opens") & ~F.col("_closes"), F.col("_block"))
    cross_block_lag = F.lag("_value").over(
        Window.partitionBy(*keys, interior_block).orderBy(order_col)
    )
    previous = F.when(F.col("_opens"), cross_block_lag).otherwise(F.col("previous"))
    return flagged_df.select(*df.columns, previous.alias("previous"))


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: Column | int,
    block: Column | None = None,
    **aggregations: Callable[[str], Column],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart.

    ``aggregations`` maps additional columns to their aggregate function, such as ``F.sum``.
    Omit ``block`` only when the time range already bounds the number of rows per key.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]

    def merge(intervals: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(start_col)
        prev_max_end = F.max(end_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_start = F.when(
            prev_max_end.isNull() | (F.col(start_col) - gap > prev_max_end),
            F.col(start_col),
        )
        return (
            intervals.withColumn("_opening", new_start)
            .withColumn("_first", F.max("_opening").over(window))
            .groupBy(*partition_cols, "_first")
            .agg(F.max(end_col).alias(end_col), *agg_exprs)
            .withColumnRenamed("_first", start_col)
        )

    if block is not None:
        df = merge(df.withColumn("_block", block), [*keys, "_block"])
    return merge(df, keys)


def peak_concurrency(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, block_length: int
) -> DataFrame:
    """Compute the peak concurrency of each key's half-open intervals per block of integer time.

    Returns one row per key and ``block_start`` in which an interval starts. ``starts`` counts
    those intervals, ``peak`` is the highest concurrency at any of their start times, and
    ``peak_at`` is the earliest start time with that concurrency.
    """
    events = F.array(
        F.struct(F.col(start_col).alias("_at"), F.lit(1).alias("_change")),
        F.struct(F.col(end_col).alias("_at"), F.lit(-1).alias("_change")),
    )
    deltas = (
        df.select(*keys, F.inline(events))
        .groupBy(*keys, "_at")
        .agg(
            F.sum("_change").alias("_change"),
            F.count_if(F.col("_change") > 0).alias("starts"),
        )
        .withColumn("block_start", F.col("_at") - F.pmod("_at", F.lit(block_length)))
    )
    running_delta = F.sum("_change").over(
        Window.partitionBy(*keys, "block_start").orderBy("_at")
    )
    peak_candidate = F.when(
        F.col("starts") > 0, F.struct("_level", (-F.col("_at")).alias("earliness"))
    )
    blocks = (
        deltas.withColumn("_level", running_delta)
        .groupBy(*keys, "block_start")
        .agg(
            F.sum("_change").alias("_change"),
            F.sum("starts").alias("starts"),
            F.max(peak_candidate).alias("_top"),
        )
    )
    open_at_block_end = F.sum("_change").over(
        Window.partitionBy(*keys).orderBy("block_start")
    )
    return blocks.select(
        *keys,
        "block_start",
        "starts",
        (open_at_block_end - F.col("_change") + F.col("_top._level")).alias("peak"),
        (-F.col("_top.earliness")).alias("peak_at"),
    ).filter(F.col("starts") > 0)
