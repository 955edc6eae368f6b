"""Multi-level aggregation in a single pass using grouping sets."""

from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_grouping_sets(
    df: DataFrame,
    common_keys: Sequence[str],
    levels: Mapping[Hashable, Sequence[str]],
    level_col: str,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by ``common_keys`` plus each level's keys, storing the level in ``level_col``.

    No two levels may have the same keys. Keys that a level doesn't group by are null in its rows.
    """
    dimensions = list(dict.fromkeys(key for keys in levels.values() for key in keys))

    def grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, dimension in enumerate(reversed(dimensions))
            if dimension not in keys
        )

    level = F.coalesce(
        *(
            F.when(F.col("_set") == grouping_id(keys), F.lit(name))
            for name, keys in levels.items()
        )
    )
    return (
        df.groupingSets(
            [[*common_keys, *keys] for keys in levels.values()],
            *common_keys,
            *dimensions
        )
        .agg(F.grouping_id().alias("_set"), *aggregates)
        .withColumn(level_col, level)
        .drop("_set")
    )
