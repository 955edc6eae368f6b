"""Deduplication against a ledger of processed keys, whose entries expire after a TTL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerline.operators.combine import top_n_per_group, union_all
from towerline.scratch import as_lookup, checkpoint_and_measure

ARRIVALS_PER_PASS = 1000


def exclude_processed(
    arrivals: DataFrame, ledger: DataFrame, key: str, time_col: str, ttl: Column
) -> DataFrame:
    """Drop arrivals that match an active entry in the ledger (``key``, ``ledger_at``)."""
    entries = ledger.select(
        F.col(key).alias("_key"), F.col("ledger_at").alias("_since")
    )
    is_active = (F.col("_since") <= F.col(time_col)) & (
        F.col(time_col) < F.col("_since") + ttl
    )
    return arrivals.join(
        as_lookup(entries), (F.col(key) == F.col("_key")) & is_active, "left_anti"
    )


def replay_ledger(
    arrivals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ttl: Column,
    per_pass: int = ARRIVALS_PER_PASS,
) -> DataFrame:
    """Add ``ledger_at``, the time of the key's latest accepted arrival at or before each row.

    An arrival is accepted unless another was accepted less than ``ttl`` (an interval that may
    depend on the key) before it. Each decision depends on all earlier ones, so a key's arrivals
    are processed in order, ``per_pass`` at a time. A join resolves the rows covered by that batch
    and the rest are deferred to the next pass. Only extremely skewed keys need more than one.
    """

    def append_if_accepted(acc: Column, arrival: Column) -> Column:
        is_duplicate = arrival < F.try_element_at(acc, F.lit(-1)) + ttl
        return F.when(is_duplicate, acc).otherwise(F.array_append(acc, arrival))

    empty_array = F.array().cast(f"array<{dict(arrivals.dtypes)[time_col]}>")
    accepted_times = F.aggregate(
        F.sort_array(F.collect_list(time_col)), empty_array, append_if_accepted
    )
    last_accepted = F.array_max(F.filter("_admitted", lambda ts: ts <= F.col(time_col)))
    is_pending = F.col(time_col) >= F.col("ledger_at") + ttl

    resolved_dfs = []
    while True:
        batch_df = top_n_per_group(arrivals, keys, [time_col], per_pass, "_place")
        entries = as_lookup(
            batch_df.groupBy(*keys).agg(accepted_times.alias("_admitted"))
        )
        joined_df, metrics = checkpoint_and_measure(
            arrivals.join(entries, list(keys))
            .withColumn("ledger_at", last_accepted)
            .drop("_admitted"),
            waiting=F.count_if(is_pending),
        )
        resolved_dfs.append(joined_df.filter(~is_pending))
        if not metrics["waiting"]:
            return union_all(resolved_dfs)
        arrivals = joined_df.filter(is_pending).drop("ledger_at")
