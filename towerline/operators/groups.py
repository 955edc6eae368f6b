"""Exact per-group statistics and joins that handle data skew."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from towerline.operators.combine import restrict_to_keys
from towerline.operators.partitions import spread
from towerline.operators.quantiles import exact_quantiles
from towerline.scratch import (
    as_lookup,
    checkpoint_and_measure,
    checkpoint_and_check_broadcastable,
    staged,
)

MAX_GROUP_ROWS_SETTING = "spark.towerline.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

_GROUP, _KEYS = "_group", "_keys"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def _find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the groups too large for one task, each with an ID, or None if there are none.

    The keys are packed into a struct because struct equality is null-safe.
    """
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys = group_sizes.filter(F.col("_rows") > get_max_group_rows(df.sparkSession))
    hot_keys, metrics = checkpoint_and_measure(
        hot_keys.select(F.struct(*keys).alias(_KEYS), "_rows"), groups=F.count("*")
    )
    if not metrics["groups"]:
        return None
    # The lookup is a reliable checkpoint, so the generated IDs are stable.
    return as_lookup(hot_keys.withColumn(_GROUP, F.monotonically_increasing_id()))


@dataclass(frozen=True)
class Quantiles:
    """A statistic that yields a column's exact, linearly interpolated quantiles as an array."""

    column: str
    fractions: tuple[float, ...]


Statistic = Column | Quantiles


def _to_single_task_aggregate(statistic: Statistic) -> Column:
    if isinstance(statistic, Quantiles):
        return F.percentile(statistic.column, list(statistic.fractions))
    return statistic


@dataclass(frozen=True)
class GroupedRows:
    """Rows grouped by ``keys`` and split into ordinary and hot (skewed) groups.

    Ordinary groups fit in one task, so any number of statistics needs only one shuffle.
    Rows of hot groups are never shuffled by key: their statistics are computed from partial
    aggregates and histograms, then joined back. Both paths give the same results.

    ``size`` is the total row count and determines the number of tasks. ``gathered`` indicates
    whether the ordinary rows have already been repartitioned by key.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None
    size: int
    gathered: bool = False

    @classmethod
    def split(
        cls, df: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
    ) -> Self:
        """Split ``df`` by group size, counted in ``sized_by`` (a cheaper superset) if given."""
        sizing_df = df if sized_by is None else sized_by
        hot_keys = _find_skewed_groups(sizing_df, keys)
        row_count = sizing_df.count()
        if hot_keys is None:
            return cls(tuple(keys), df, None, row_count)
        keyed_df = df.withColumn(_KEYS, F.struct(*keys))
        return cls(
            tuple(keys),
            keyed_df.join(hot_keys, _KEYS, "left_anti").drop(_KEYS),
            staged(keyed_df.join(hot_keys, _KEYS).drop(_KEYS, "_rows")),
            row_count,
        )

    @property
    def columns(self) -> list[str]:
        return self.ordinary.columns

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a row-wise transform, which must preserve the keys and any unrelated columns."""
        hot_df = None if self.hot is None else transform(self.hot)
        return replace(self, ordinary=transform(self.ordinary), hot=hot_df)

    def restrict(self, keys_df: DataFrame, on: Sequence[str]) -> Self:
        """Keep the groups whose key columns ``on`` have a match in ``keys_df``."""
        keys_df = as_lookup(keys_df.select(*on).distinct())
        # Repartition afterwards: a shuffle join leaves all groups that share ``on`` in one task.
        ordinary_df = restrict_to_keys(self.ordinary, keys_df, on)
        groups = replace(
            self, ordinary=spread(ordinary_df, self.keys, self.size), gathered=True
        )
        if self.hot is None:
            return groups
        matched_keys = as_lookup(
            restrict_to_keys(self.hot.select(*on).distinct(), keys_df, on)
        )
        return replace(groups, hot=restrict_to_keys(self.hot, matched_keys, on))

    def attach(self, **statistics: Statistic) -> Self:
        """Add statistics of each row's group as new columns."""
        window = Window.partitionBy(*self.keys)
        partitioned_df = (
            self.ordinary
            if self.gathered
            else spread(self.ordinary, self.keys, self.size)
        )
        ordinary_df = partitioned_df.withColumns(
            {
                name: _to_single_task_aggregate(statistic).over(window)
                for name, statistic in statistics.items()
            }
        )
        groups = replace(self, ordinary=ordinary_df, gathered=True)
        if self.hot is None:
            return groups
        summary = as_lookup(self._summarise_hot(statistics))
        return replace(groups, hot=self.hot.join(summary, _GROUP))

    def condense(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a within-group aggregation, which must shrink even hot groups to fit one task.

        The result is partitioned by the keys, so later per-group steps need no shuffle.
        """
        if self.hot is None:
            return aggregate(self.ordinary)
        aggregated_df = aggregate(self.ordinary).unionByName(
            aggregate(self.hot.drop(_GROUP))
        )
        return spread(aggregated_df, self.keys, self.size)

    def summarise(self, **statistics: Statistic) -> DataFrame:
        """Return one row per group with its keys and statistics."""
        summary = self.ordinary.groupBy(*self.keys).agg(
            *(
                _to_single_task_aggregate(statistic).alias(name)
                for name, statistic in statistics.items()
            )
        )
        if self.hot is None:
            return summary
        return summary.unionByName(
            self._summarise_hot(statistics, *self.keys).drop(_GROUP)
        )

    def rows(self) -> DataFrame:
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop(_GROUP))

    def _summarise_hot(
        self, statistics: dict[str, Statistic], *key_cols: str
    ) -> DataFrame:
        quantiles = {
            name: s for name, s in statistics.items() if isinstance(s, Quantiles)
        }
        agg_exprs = [
            s.alias(name) for name, s in statistics.items() if name not in quantiles
        ]
        summary = self.hot.groupBy(_GROUP, *key_cols).agg(F.count("*"), *agg_exprs)
        if quantiles:
            summary = summary.join(self._hot_quantiles(quantiles), _GROUP, "left")
        return summary.select(_GROUP, *key_cols, *statistics)

    def _hot_quantiles(self, specs: dict[str, Quantiles]) -> DataFrame:
        """Compute all quantiles in shared passes, with one group per hot group and column."""
        value_array = F.array(
            *(F.col(spec.column).cast("double") for spec in specs.values())
        )
        values_df = self.hot.select(
            _GROUP, F.posexplode(value_array).alias("column", "value")
        ).select((F.col(_GROUP) * len(specs) + F.col("column")).alias("group"), "value")
        column_index = (F.col("group") % len(specs)).cast("int")
        fractions = F.lit([list(spec.fractions) for spec in specs.values()])
        pivot_exprs = [
            F.max(F.when(column_index == index, F.col("quantiles"))).alias(name)
            for index, name in enumerate(specs)
        ]
        quantiles_df = exact_quantiles(values_df, fractions[column_index])
        return quantiles_df.groupBy(
            F.expr(f"`group` DIV {len(specs)}").alias(_GROUP)
        ).agg(*pivot_exprs)


def make_skew_joiner(df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner-joins ``df`` on ``key`` to a DataFrame with one row per key.

    Intended for iterative algorithms, where the other side is an aggregate and Spark can't split
    a skewed partition by itself. ``df`` is computed once and broadcast if small. Otherwise its hot
    keys are salted across several tasks, and only the other side's matching rows are replicated.
    """
    df, is_broadcastable = checkpoint_and_check_broadcastable(df)
    hot_keys = None if is_broadcastable else _find_skewed_groups(df, [key])
    if hot_keys is None:
        return partial((F.broadcast(df) if is_broadcastable else df).join, on=key)
    required_shards = F.ceil(F.col("_rows") / get_max_group_rows(df.sparkSession))
    hot_keys = hot_keys.select(f"{_KEYS}.*", required_shards.alias("_shards"))
    num_shards = F.coalesce("_shards", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(hot_keys, key, "left")
            .withColumn("_salt", salt)
            .drop("_shards")
        )

    salted_df = add_salt(df, F.pmod(F.xxhash64(*df.columns), num_shards))
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), num_shards - 1))
    return lambda other: salted_df.join(
        add_salt(other, all_salts), [key, "_salt"]
    ).drop("_salt")
