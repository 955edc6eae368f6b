"""Streaming deduplication by key, backed by Spark's state store."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    df: DataFrame, key: str, state_ttl: str | None = None
) -> DataFrame:
    """Deduplicate a stream by ``key``.

    Keys stay in state indefinitely by default. With a ``state_ttl`` such as ``"3 days"``, they stay
    for at least that long after ingestion, which bounds state growth. Expiry uses processing time,
    not event time, so it can let a duplicate through but never drops a new key.
    """
    batch_deduped_df = _deduplicate_within_batches(df, key)
    if state_ttl is None:
        return batch_deduped_df.dropDuplicates([key])
    watermarked_df = batch_deduped_df.withColumn(
        "_seen", F.current_timestamp()
    ).withWatermark("_seen", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark([key]).drop("_seen")


def _deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key in each Arrow batch.

    Streaming deduplication has no map-side step before its shuffle, so many replays of one message
    would cause skew in a single task. Only the key column is sent from the JVM to Python.
    """

    def is_first(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, value_set=keys), np.arange(len(keys)))

    return df.filter(F.arrow_udf(is_first, "boolean").asNondeterministic()(key))
