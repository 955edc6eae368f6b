"""JDBC readers for the network management databases, which run as multiple instances."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from towerline.days import Hours
from towerline.functions.columns import quoted
from towerline.functions.times import (
    SECOND_FORMAT,
    format_timestamp,
    timestamp_ntz_literal,
)
from towerline.operators.combine import union_tagged

JDBC_FETCH_SIZE = 10_000
ID_SUFFIXES = ("_id", "_gid")


@dataclass(frozen=True)
class Database:
    """A JDBC endpoint. ``options`` are Spark JDBC options, such as ``user`` and ``password``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(
        self, spark: SparkSession, table: str, **partition_options: object
    ) -> DataFrame:
        """Read a table, lowercasing names and casting decimal ids to long, counters to double."""
        df = self._reader(spark).load(
            format="jdbc", url=self.url, dbtable=table, **partition_options
        )
        return df.select(*map(_normalize_column, df.schema.fields))

    def read_parts(
        self, spark: SparkSession, table: str, predicates: Sequence[str]
    ) -> DataFrame:
        """Read a table like ``read``, with one query per predicate, within the connection limit."""
        df = self._reader(spark).jdbc(self.url, table, predicates=list(predicates))
        return df.select(*map(_normalize_column, df.schema.fields)).coalesce(
            self.connections
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        defaults = {"fetchsize": JDBC_FETCH_SIZE, "preferTimestampNTZ": True}
        return spark.read.options(**{**defaults, **self.options})


def _normalize_column(source: StructField) -> Column:
    name = source.name.lower()
    column = F.col(quoted(source.name))
    if isinstance(source.dataType, DecimalType):
        column = column.cast("long" if name.endswith(ID_SUFFIXES) else "double")
    return column.alias(name)


def read_jdbc_snapshot(
    spark: SparkSession,
    instances: Mapping[int, Database],
    table: str,
    split_by: str | None = None,
) -> DataFrame:
    """Read a full table from every instance and union the results, tagged with ``db_instance``.

    If ``split_by`` names an integer column, each instance is read in parallel, partitioned on it.
    """

    def read_instance(database: Database) -> DataFrame:
        if split_by is None:
            return database.read(spark, table)
        bounds_query = f"(SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {table}) extremes"
        lower_bound, upper_bound = database.read(spark, bounds_query).first()
        return database.read(
            spark,
            table,
            partitionColumn=split_by,
            lowerBound=int(lower_bound or 0),
            upperBound=int(upper_bound or 0),
            numPartitions=database.connections,
        )

    return union_tagged(
        {instance_id: read_instance(db) for instance_id, db in instances.items()},
        "db_instance",
    )


def build_hour_predicates(hours: Hours) -> list[str]:
    """Build one predicate per hour, using JDBC timestamp escape syntax for portability."""
    return [
        f"period_start_time >= {{ts '{start}'}} AND period_start_time < {{ts '{end}'}}"
        for start, end in pairwise(hours.and_next())
    ]


def read_jdbc_slice(
    spark: SparkSession, instances: Mapping[int, Database], table: str, hours: Hours
) -> DataFrame:
    """Read an hour range of a counter table from every instance, in the ``db_counters`` format.

    Each hour is a separate query, so backfills are read in parallel.
    """
    period_start = F.col("period_start_time")
    start = timestamp_ntz_literal(hours.first)
    end = timestamp_ntz_literal(hours.end)
    predicates = build_hour_predicates(hours)
    instance_dfs = {
        instance_id: db.read_parts(spark, table, predicates)
        for instance_id, db in instances.items()
    }
    df = union_tagged(instance_dfs, "db_instance").filter(
        (period_start >= start) & (period_start < end)
    )
    return df.withColumns(
        {
            "source_table": F.lit(table),
            "period_start_time": format_timestamp(period_start, SECOND_FORMAT),
        }
    )
