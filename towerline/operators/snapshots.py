"""Operators on tables that store a full snapshot per date or version number."""

from collections.abc import Container, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerline.operators.combine import drop_duplicated_keys, union_all
from towerline.operators.periods import collect_distinct_periods


def filter_latest_version(df: DataFrame, version_col: str) -> DataFrame:
    """Keep the rows with the highest value of ``version_col``."""
    return df.filter(F.col(version_col) == df.select(F.max(version_col)).scalar())


def get_consecutive_pairs(
    df: DataFrame, snapshot_col: str, targets: Container | None = None
) -> list[tuple[Any, Any]]:
    """Return consecutive ``(earlier, later)`` snapshots, with ``later`` in ``targets`` if given."""
    pairs = pairwise(collect_distinct_periods(df, snapshot_col))
    return [pair for pair in pairs if targets is None or pair[1] in targets]


def explode_snapshot_pairs(
    df: DataFrame, snapshot_col: str, pairs: Sequence[tuple[Any, Any]]
) -> DataFrame:
    """Emit each row once per pair that includes its snapshot, adding ``earlier`` and ``later``."""
    dtype = dict(df.dtypes)[snapshot_col]
    pairs_array = F.lit([list(pair) for pair in pairs]).cast(f"array<array<{dtype}>>")
    pairs_df = (
        df.sparkSession.range(1, numPartitions=1)
        .select(F.explode(pairs_array).alias("pair"))
        .selectExpr(
            "pair[0] AS earlier", "pair[1] AS later", f"explode(pair) AS {snapshot_col}"
        )
    )
    snapshot_ids = sorted({snapshot_id for pair in pairs for snapshot_id in pair})
    # Safe to broadcast: two rows per snapshot, and at most MAX_PERIODS snapshots.
    return df.filter(F.col(snapshot_col).isin(snapshot_ids)).join(
        F.broadcast(pairs_df), snapshot_col
    )


def diff_snapshots(
    df: DataFrame,
    snapshot_col: str,
    pairs: Sequence[tuple[Any, Any]],
    keys: Sequence[str],
) -> DataFrame:
    """Return the rows whose ``keys`` occur exactly once in a pair of snapshots.

    ``status`` is NEW for rows from the later snapshot and DELETE for rows from the earlier one.
    """
    unmatched_df = drop_duplicated_keys(
        explode_snapshot_pairs(df, snapshot_col, pairs), ["later", *keys]
    )
    status = F.when(F.col(snapshot_col) == F.col("later"), "NEW").otherwise("DELETE")
    return unmatched_df.withColumn("status", status)


def change_status(old_col: str, new_col: str) -> Column:
    """Classify a key known to differ as NEW, DELETE or CHANGE, based on which side is null."""
    return (
        F.when(F.col(old_col).isNull(), "NEW")
        .when(F.col(new_col).isNull(), "DELETE")
        .otherwise("CHANGE")
    )


def join_previous_snapshot(
    facts: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    fact_date_col: str,
    snapshot_date_col: str,
) -> DataFrame:
    """As-of join each fact to its key's latest snapshot row from strictly before the fact's date.

    Both sides must have at most one row per key and date, which bounds the window partition size.
    """
    fact_columns = [name for name in facts.columns if name not in keys]
    snapshot_columns = [name for name in snapshots.columns if name not in keys]

    def to_events(
        df: DataFrame, date_col: str, columns: Sequence[str], struct_col: str
    ) -> DataFrame:
        return df.select(
            *keys, F.col(date_col).alias("_day"), F.struct(*columns).alias(struct_col)
        )

    events = union_all(
        [
            to_events(facts, fact_date_col, fact_columns, "_fact"),
            to_events(snapshots, snapshot_date_col, snapshot_columns, "_snapshot"),
        ]
    )
    facts_first_window = Window.partitionBy(*keys).orderBy(
        "_day", F.col("_fact").isNull()
    )
    return (
        events.withColumn(
            "_snapshot", F.last("_snapshot", ignorenulls=True).over(facts_first_window)
        )
        .filter(F.col("_fact").isNotNull())
        .select(*keys, "_fact.*", "_snapshot.*")
    )
