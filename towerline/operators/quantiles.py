"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerline.scratch import as_lookup, staged

HISTOGRAM_BINS = 4096

_RANGE_KEYS = ("group", "low", "high")


def exact_quantiles(df: DataFrame, fractions: Column) -> DataFrame:
    """Compute linearly interpolated ``quantiles`` of the finite ``value`` column per ``group``.

    ``fractions`` is an array of numbers from 0 to 1 and may depend on ``group``. The results
    match Spark's ``percentile``, but no task ever holds all of a group's values: each target
    rank is located with histograms, and every pass narrows its search range to a single bin.
    Only the first passes scan all values; later ones read the few that are still in range.
    """
    df = df.filter(F.col("value").isNotNull())
    positions = F.transform(fractions, lambda fraction: fraction * (F.col("size") - 1))
    ranks = F.array_union(
        F.transform(positions, lambda position: F.floor(position)),
        F.transform(positions, lambda position: F.ceil(position)),
    )
    searches = staged(
        df.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .select(
            "*", F.lit(0).cast("long").alias("below"), F.explode(ranks).alias("rank")
        )
    )
    is_unresolved = F.col("low") < F.col("high")
    for iteration in count():
        if searches.filter(is_unresolved).isEmpty():
            break
        # A group's ranges are equal or disjoint, so no value is matched twice.
        ranges = as_lookup(
            searches.filter(is_unresolved).select(*_RANGE_KEYS).distinct()
        )
        in_range = F.col("value").between(F.col("low"), F.col("high"))
        df = df.select("group", "value").join(ranges, "group").filter(in_range)
        if iteration > 0:
            df = staged(df)
        narrowed = _narrow_search_ranges(
            searches.filter(is_unresolved), _build_histograms(df)
        )
        searches = staged(searches.filter(~is_unresolved).unionByName(narrowed))

    rank_values_df = searches.groupBy("group", "size").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "low"))).alias("at_rank")
    )
    value_by_rank = F.col("at_rank")
    quantiles = F.transform(
        positions,
        lambda position: _interpolate(position, lambda rank: value_by_rank[rank]),
    )
    return rank_values_df.select("group", quantiles.alias("quantiles"))


def _build_histograms(df: DataFrame) -> DataFrame:
    """Return each range's non-empty bins with their count (``held``) and offset (``before``).

    Values are binned on both a linear and a logarithmic scale, so that a few extreme outliers
    can't push all other values into a single bin.
    """
    linear = [F.col(name) for name in ("value", "low", "high")]
    logarithmic = [F.signum(col) * F.log1p(F.abs(col)) for col in linear]
    bin_ids = [
        F.width_bucket(*scale, HISTOGRAM_BINS) for scale in (linear, logarithmic)
    ]
    bins = df.groupBy(*_RANGE_KEYS, *bin_ids).agg(
        F.count("*").alias("held"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    cumulative_count = F.sum("held").over(
        Window.partitionBy(*_RANGE_KEYS).orderBy("least")
    )
    return bins.withColumn("before", cumulative_count - F.col("held"))


def _narrow_search_ranges(searches: DataFrame, bins: DataFrame) -> DataFrame:
    """Narrow each search to the bin containing its rank; ``below`` counts the smaller values."""
    narrowed = searches.join(bins, list(_RANGE_KEYS)).withColumns(
        {
            "below": F.col("below") + F.col("before"),
            "low": F.col("least"),
            "high": F.col("most"),
        }
    )
    contains_rank = (F.col("rank") - F.col("below")).between(0, F.col("held") - 1)
    return narrowed.filter(contains_rank).select(*searches.columns)


def sorted_quantile(sorted_values: Column, fraction: float) -> Column:
    """Return the interpolated quantile of an ascending array without nulls, or null if empty.

    For groups that fit in one task, sorting ``collect_list`` is twice as fast as ``percentile``.
    """
    position = fraction * (F.size(sorted_values) - 1)
    return _interpolate(position, lambda rank: F.get(sorted_values, rank.cast("int")))


def _interpolate(position: Column, value_at_rank: Callable[[Column], Column]) -> Column:
    lower, upper = F.floor(position), F.ceil(position)
    low = value_at_rank(lower)
    high = value_at_rank(upper)
    return F.when(low == high, low).otherwise(
        (upper - position) * low + (position - lower) * high
    )
