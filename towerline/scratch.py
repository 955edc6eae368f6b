"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DatetimeType,
    NumericType,
    StructField,
)

from towerline import filesystem
from towerline.functions.columns import quoted

BROADCAST_BYTES = 32 * 1024 * 1024
ROW_OVERHEAD_BYTES = 32
ARRAY_OVERHEAD_BYTES = 16
FIELD_BYTES = 8
CONCURRENT_ACTIONS = 8


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        is_local = sc.master == "local" or sc.master.startswith("local[")
        if not configured_dir and not is_local:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="towerline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/towerline-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class StagingScope:
    """Tracks the tables written by ``staged`` during one unit of work, and their paths."""

    outer: Self | None
    folders: dict[DataFrame, str] = field(default_factory=dict)

    def release(self, *tables: DataFrame) -> None:
        """Delete staged tables that are no longer needed."""
        for table in tables:
            filesystem.delete(table.sparkSession, self.folders.pop(table))

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a staged table past this scope, passing ownership to the outer scope, if any."""
        path = self.folders.pop(table)
        if self.outer is not None:
            self.outer.folders[table] = path
        return table


_active_scope: ContextVar[StagingScope | None] = ContextVar(
    "staging_scope", default=None
)


@contextmanager
def staging_scope() -> Iterator[StagingScope]:
    """Open a scope whose staged tables are deleted on exit. Also works as a decorator."""
    scope = StagingScope(_active_scope.get())
    token = _active_scope.set(scope)
    try:
        yield scope
    finally:
        _active_scope.reset(token)
        scope.release(*scope.folders)


def staged(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, so downstream reads get pruning and accurate size statistics.

    The table is deleted when the enclosing ``staging_scope`` exits, or kept if there is none.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    if (scope := _active_scope.get()) is not None:
        scope.folders[staged_df] = path
    return staged_df


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage. Has less startup overhead than ``staged``."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the context, keeping its lineage to recompute lost partitions."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def checkpoint_and_measure(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute aggregate metrics over all its rows in the same pass."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return checkpointed(df.observe(observation, *aliased_metrics)), observation.get


def _variable_length_bytes_sql(column: StructField) -> str:
    """Return SQL that estimates a value's size in bytes, excluding its fixed-width row field."""
    data_type = column.dataType
    name = quoted(column.name)
    fixed_width_types = BooleanType | DatetimeType | NumericType
    if isinstance(data_type, fixed_width_types):
        return "0"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, fixed_width_types
    ):
        return (
            f"coalesce({ARRAY_OVERHEAD_BYTES} + {FIELD_BYTES}L * array_size({name}), 0)"
        )
    return f"coalesce(octet_length(CAST({name} AS STRING)), 0)"


def checkpoint_and_check_broadcastable(df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint ``df`` and check whether its measured size is within ``BROADCAST_BYTES``."""
    fixed_bytes = ROW_OVERHEAD_BYTES + FIELD_BYTES * len(df.schema)
    row_bytes = F.expr(
        " + ".join([str(fixed_bytes), *map(_variable_length_bytes_sql, df.schema)])
    )
    checkpointed_df, metrics = checkpoint_and_measure(df, size=F.sum(row_bytes))
    return checkpointed_df, (metrics["size"] or 0) <= BROADCAST_BYTES


def as_lookup(df: DataFrame) -> DataFrame:
    """Prepare the smaller side of a join whose larger side may be skewed.

    ``df`` is checkpointed, measured and broadcast if small enough. Otherwise it is joined as a
    plain materialized relation, the plan shape Spark needs to split skewed join partitions.
    """
    checkpointed_df, is_broadcastable = checkpoint_and_check_broadcastable(df)
    return F.broadcast(checkpointed_df) if is_broadcastable else checkpointed_df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
