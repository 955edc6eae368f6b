"""Resampling and reshaping of long-format time series (keys, wall-clock time and measures)."""

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerline.functions.columns import quoted
from towerline.functions.numbers import round_for_ranking
from towerline.functions.times import (
    local_epoch_seconds,
    as_date,
    from_epoch_millis,
    start_of_day,
    minutes,
)
from towerline.operators.combine import top_n_per_group
from towerline.operators.partitions import spread

MINUTES_PER_DAY = 24 * 60
TIME_COLUMN_PATTERN = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")


def resample_max(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step_minutes: int,
    measures: Sequence[str],
) -> DataFrame:
    """Return each measure's maximum per key and time bucket, labelled by the bucket's start."""
    bucket = F.window(time_col, f"{step_minutes} minutes")["start"]
    return df.groupBy(*keys, bucket.alias(time_col)).agg(
        *(F.max(m).alias(m) for m in measures)
    )


def upsample_ffill(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step_minutes: int,
    measures: Sequence[str],
    day: str,
) -> DataFrame:
    """Upsample each series to a regular grid, forward-filling every measure.

    The grid spans a series' first to last bucket. It is only generated for the date in the key
    column ``day``, so a timestamp that is years out of range adds no cost.
    """
    step = minutes(step_minutes)
    series_window = Window.partitionBy(*keys).orderBy(time_col)
    ffill_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    valid_until = F.coalesce(
        F.lead(time_col).over(series_window) - step, F.col(time_col)
    )
    day_end = start_of_day(day) + minutes(MINUTES_PER_DAY - step_minutes)
    intervals = resample_max(df, keys, time_col, step_minutes, measures).select(
        *keys,
        F.greatest(F.col(time_col), start_of_day(day)).alias("_from"),
        F.least(valid_until, day_end).alias("_to"),
        *(
            F.last(name, ignorenulls=True).over(ffill_window).alias(name)
            for name in measures
        ),
    )
    grid = F.explode(F.sequence("_from", "_to", step))
    return intervals.filter(F.col("_from") <= F.col("_to")).select(
        *keys, grid.alias(time_col), *measures
    )


def get_peak_rows(
    df: DataFrame, keys: Sequence[str], time_col: str, total_col: str
) -> DataFrame:
    """Return each key's row with the highest sum in ``total_col``, the earliest on ties."""
    return top_n_per_group(
        df, keys, [round_for_ranking(total_col).desc(), time_col], 1, "_place"
    ).drop("_place")


def most_frequent_date(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Return the most frequent date among each key's distinct timestamps, the earliest on ties."""
    return (
        df.select(*keys, time_col)
        .distinct()
        .groupBy(*keys)
        .agg(F.mode(as_date(time_col), deterministic=True).alias(output_col))
    )


def pivot_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    slots: Sequence[datetime],
) -> DataFrame:
    """Pivot to one row per key and one timestamp-named column per slot; duplicates take the max."""
    slot_seconds = [
        (slot - datetime(1970, 1, 1)) // timedelta(seconds=1) for slot in slots
    ]
    # Repartitioning by the keys first avoids the two shuffles that the pivot would add.
    grouped = spread(
        df.withColumn(time_col, local_epoch_seconds(time_col)), keys, df.count()
    ).groupBy(*keys)
    return (
        grouped.pivot(time_col, slot_seconds)
        .agg(F.max(value_col))
        .toDF(*keys, *map(str, slots))
    )


def get_time_columns(wide_df: DataFrame) -> list[str]:
    return [name for name in wide_df.columns if TIME_COLUMN_PATTERN.fullmatch(name)]


def columns_to_array(names: Sequence[str | None]) -> Column:
    """Combine the named columns into an array of doubles, with null where a name is None.

    Built as a SQL string, which is much faster than creating hundreds of Column objects.
    """
    elements_sql = ", ".join("null" if name is None else quoted(name) for name in names)
    return F.expr(f"array({elements_sql})").cast("array<double>")


def unpivot_time(wide_df: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """Unpivot the timestamp-named columns to long format, with one row per non-null value."""
    slot_cols = get_time_columns(wide_df)
    keys = [name for name in wide_df.columns if name not in slot_cols]
    timestamps = F.split(F.lit(",".join(slot_cols)), ",").try_cast(
        "array<timestamp_ntz>"
    )
    return (
        wide_df.select(
            *keys,
            F.posexplode(columns_to_array(slot_cols)).alias("_position", value_col),
        )
        .filter(F.col(value_col).isNotNull())
        .select(*keys, timestamps[F.col("_position")].alias(time_col), value_col)
    )


def pack_series_chunks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    step_minutes: int,
    chunk_size: int,
) -> DataFrame:
    """Pack a series into arrays of ``chunk_size`` values, ``step_minutes`` apart.

    Timestamps must be unique within a series. ``time_col`` becomes the chunk's start time and
    ``value_col`` the array, with nulls for missing samples. Every timestamp, even off-grid, maps
    to one index of one chunk, so chunks of different series can be summed element-wise. Joining
    or grouping chunks processes each key once per ``chunk_size`` samples.
    """
    if chunk_size == 1:
        return df.select(*keys, time_col, F.array(value_col).alias(value_col))
    step_seconds = step_minutes * 60
    index = F.expr(f"pmod(_second, {step_seconds * chunk_size}) DIV {step_seconds}")
    elements_sql = ", ".join(
        f"max(if(_place = {n}, {quoted(value_col)}, null))" for n in range(chunk_size)
    )
    return (
        df.withColumn("_second", local_epoch_seconds(time_col))
        .withColumn("_place", index)
        .groupBy(
            *keys, (F.col("_second") - F.col("_place") * step_seconds).alias(time_col)
        )
        .agg(F.expr(f"array({elements_sql})").alias(value_col))
        .withColumn(time_col, from_epoch_millis(F.col(time_col) * 1000))
    )


def unpack_series_chunks(
    chunks: DataFrame, time_col: str, value_col: str, step_minutes: int
) -> DataFrame:
    """Explode the output of ``pack_series_chunks`` back into a long-format series."""
    other_cols = [name for name in chunks.columns if name != value_col]
    return (
        chunks.select(*other_cols, F.posexplode(value_col).alias("_place", value_col))
        .filter(F.col(value_col).isNotNull())
        .withColumn(time_col, F.col(time_col) + minutes(F.col("_place") * step_minutes))
        .drop("_place")
    )
