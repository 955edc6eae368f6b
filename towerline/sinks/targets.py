"""Append-only load targets, backed by Parquet or a database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline import filesystem
from towerline.operators.combine import union_all
from towerline.operators.periods import MAX_PUSHDOWN_DAYS, filter_dates
from towerline.scratch import as_lookup
from towerline.sources.jdbc import Database
from towerline.sources.tables import (
    Schema,
    create_empty_df,
    get_partition_folders,
    read_parquet,
)

WRITE_BATCH_SIZE = 10_000
# Input with more distinct dates than this (e.g. from faulty clocks) is joined to the full target.
MAX_LOOKUP_DAYS = 1_000


@dataclass(frozen=True)
class ColumnLimits:
    """A target's column constraints: narrower integer types by column and a max string length."""

    integers: Mapping[str, str] = field(default_factory=dict)
    max_text: int | None = None

    def __bool__(self) -> bool:
        return bool(self.integers) or self.max_text is not None

    def misfit(self, dtypes: Sequence[tuple[str, str]]) -> Column:
        """Return the name of the first column that violates its limit, or null for a valid row."""
        violations = [F.lit(None).cast("string")]
        for name, dtype in dtypes:
            if name in self.integers:
                narrowed = F.col(name).try_cast(self.integers[name])
                violations.append(
                    F.when(narrowed.isNull() & F.col(name).isNotNull(), name)
                )
            elif dtype == "string" and self.max_text is not None:
                violations.append(F.when(F.length(name) > self.max_text, name))
        return F.coalesce(*violations)


class Target(Protocol):
    limits: ColumnLimits

    def append(self, df: DataFrame) -> None:
        """Append rows using the target's batch size, including any partial batch."""

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the target may contain rows."""

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the whole target with the columns of ``schema``."""

    def read_days(
        self, spark: SparkSession, schema: Schema, date_col: str, days: Sequence[date]
    ) -> DataFrame:
        """Read only the given days, avoiding a full scan where possible."""


@dataclass(frozen=True)
class ParquetTarget:
    """A Parquet directory. Optional batches map to row groups, so they don't create small files."""

    path: str
    partition_by: tuple[str, ...] = ()
    batch_rows: int | None = None
    limits: ColumnLimits = ColumnLimits()

    def append(self, df: DataFrame) -> None:
        writer = df.write.mode("append").partitionBy(*self.partition_by)
        # A row may hold an entire file, so Parquet must not buffer 100 rows before a size check.
        writer = writer.option("parquet.page.size.row.check.min", 1)
        if self.batch_rows is not None:
            writer = writer.option("parquet.block.row.count.limit", self.batch_rows)
        writer.parquet(self.path)

    def exists(self, spark: SparkSession) -> bool:
        return filesystem.exists(spark, self.path)

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        return read_parquet(spark, self.path, schema)

    def read_days(
        self, spark: SparkSession, schema: Schema, date_col: str, days: Sequence[date]
    ) -> DataFrame:
        folders = (
            get_partition_folders(date_col, days)
            if self.partition_by[:1] == (date_col,)
            else None
        )
        return filter_dates(
            read_parquet(spark, self.path, schema, folders), date_col, days
        )


@dataclass(frozen=True)
class JdbcTarget:
    """An existing database table. Each task inserts its rows in one transaction."""

    database: Database
    table: str
    batch_rows: int = WRITE_BATCH_SIZE
    limits: ColumnLimits = ColumnLimits()

    def append(self, df: DataFrame) -> None:
        write_jdbc_batched(df, self.database, self.table, self.batch_rows)

    def exists(self, spark: SparkSession) -> bool:
        return True

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        typed_cols = [
            F.col(name).cast(dtype)
            for name, dtype in create_empty_df(spark, schema).dtypes
        ]
        return self.database.read(spark, self.table).select(*typed_cols)

    def read_days(
        self, spark: SparkSession, schema: Schema, date_col: str, days: Sequence[date]
    ) -> DataFrame:
        return filter_dates(self.read(spark, schema), date_col, days)


def write_jdbc_batched(
    df: DataFrame, database: Database, table: str, batch_size: int = WRITE_BATCH_SIZE
) -> None:
    """Append to a database table in batches, within the database's connection limit."""
    df.write.save(
        format="jdbc",
        mode="append",
        url=database.url,
        dbtable=table,
        numPartitions=database.connections,
        **{"batchsize": batch_size, **database.options},
    )


def find_missing_rows(
    df: DataFrame,
    target: Target,
    keys: Sequence[str],
    date_col: str,
    near: str | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in the target.

    The key must determine ``date_col``, because only matching dates of the target are scanned.
    If it also determines the column ``near``, each date's scan is limited to the min/max range
    of that column in ``df``.
    """
    spark = df.sparkSession
    if not target.exists(spark):
        return df
    schema = df.select(*dict.fromkeys([*keys, date_col, near or date_col])).schema
    bounds_df = df.groupBy(date_col).agg(
        F.min(near or date_col), F.max(near or date_col)
    )
    bounds_by_day = {
        day: bounds for day, *bounds in bounds_df.dropna().take(MAX_LOOKUP_DAYS + 1)
    }
    if len(bounds_by_day) > MAX_LOOKUP_DAYS:
        existing_df = target.read(spark, schema)
    elif near is None or not 0 < len(bounds_by_day) <= MAX_PUSHDOWN_DAYS:
        existing_df = target.read_days(spark, schema, date_col, list(bounds_by_day))
    else:
        existing_df = union_all(
            target.read_days(spark, schema, date_col, [day]).filter(
                F.col(near).between(*bounds)
            )
            for day, bounds in bounds_by_day.items()
        )
    return df.join(
        as_lookup(existing_df.select(*keys)), list(keys), "left_anti"
    ).select(*df.columns)


def write_ignore_conflicts(
    df: DataFrame,
    target: Target,
    keys: Sequence[str],
    date_col: str,
    near: str | None = None,
) -> None:
    """Append only the rows returned by ``find_missing_rows``, making the write idempotent.

    ``df`` must be unique on ``keys``. Assumes a single writer per target.
    """
    target.append(find_missing_rows(df, target, keys, date_col, near))
