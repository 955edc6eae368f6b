"""Micro-batch processing helpers and hour-partitioned tables that streams update incrementally."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline import filesystem
from towerline.functions.columns import ColumnOrName, as_column
from towerline.functions.numbers import clamp
from towerline.functions.times import as_date
from towerline.scratch import staged, staging_scope
from towerline.sinks.warehouse import Warehouse
from towerline.sources.tables import read_parquet

HOURS_PER_DAY = 24
# Partition column of a StreamTable: whole hours since the Unix epoch. Faulty clocks can report
# arbitrary timestamps, so out-of-range values are clamped to the boundary hours of this century.
HOUR_COLUMN = "epoch_hour"
_EPOCH_HOUR_BOUNDS = [
    (date(year, 1, 1) - date(1970, 1, 1)).days * HOURS_PER_DAY for year in (2000, 2100)
]
_ROW_NUMBER_BITS = 33


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
) -> None:
    """Call ``process_batch`` on each micro-batch until all available data is processed.

    After an interruption, the next run retries the unfinished batch with the same rows and batch
    ID. Data staged by a batch is deleted when that batch ends.
    """
    writer = stream_df.writeStream.foreachBatch(staging_scope()(process_batch)).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=checkpoint_path).awaitTermination()


def split_batch(
    batch_df: DataFrame, order_by: Sequence[str], max_rows: int
) -> Iterator[DataFrame]:
    """Split a batch into consecutive chunks of at most ``max_rows`` rows.

    ``order_by`` defines the order across chunks and must be a unique key. Splitting is needed
    because a file source always reads whole files, regardless of their size.
    """
    if batch_df.count() <= max_rows:
        yield batch_df
        return
    row_id = F.col("_row")
    sorted_df = staged(
        batch_df.orderBy(*order_by).withColumn("_row", F.monotonically_increasing_id())
    )
    # Row IDs increase monotonically, with gaps only between the sorted partitions.
    id_ranges_df = sorted_df.groupBy(F.shiftright(row_id, _ROW_NUMBER_BITS)).agg(
        F.min(row_id), F.max(row_id) + 1
    )
    chunk_starts, rows_seen = [], 0
    for _, first_id, end_id in sorted(id_ranges_df.collect()):
        chunk_starts += range(first_id + -rows_seen % max_rows, end_id, max_rows)
        rows_seen += end_id - first_id
    for start, stop in pairwise([*chunk_starts, end_id]):
        yield sorted_df.filter((row_id >= start) & (row_id < stop)).drop("_row")


@dataclass(frozen=True)
class PartitionUpdate:
    """The partitions that a batch updated (``hours``) and their pre-batch snapshot (``before``)."""

    hours: set[int]
    before: DataFrame


@dataclass(frozen=True)
class StreamTable:
    """A plain Parquet table, partitioned by the hour of ``time``, with exactly-once updates.

    The table holds the state of a single stream. Each batch rewrites only the affected partitions,
    so arbitrarily late rows are included and no state accumulates in executor memory. Those
    partitions are first snapshotted alongside the stream's checkpoint, so a retried batch starts
    from the snapshot rather than from the output of a failed attempt.
    """

    warehouse: Warehouse
    stream: str
    name: str
    time: ColumnOrName
    schema: str

    def read(
        self, spark: SparkSession, hours: Iterable[int] | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, {HOUR_COLUMN} int"
        return self.warehouse.load(spark, self.name, schema, HOUR_COLUMN, hours).drop(
            HOUR_COLUMN
        )

    def stored_hours(self, spark: SparkSession) -> set[int]:
        names = filesystem.list_names(spark, self.warehouse.table(self.name))
        return {
            int(name.partition("=")[2])
            for name in names
            if name.startswith(HOUR_COLUMN)
        }

    def hours_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct hour partitions of ``df``, bounded to one century of hours."""
        return {
            row[HOUR_COLUMN]
            for row in self._placed(df).select(HOUR_COLUMN).distinct().collect()
        }

    def begin(
        self, spark: SparkSession, batch_id: int, hours: Iterable[int]
    ) -> DataFrame:
        """Return a pre-batch snapshot of the given partitions, reusing it if the batch is retried."""
        snapshot_path = f"{self.warehouse.checkpoint(self.stream)}/before/{self.name}"
        marker_path = f"{snapshot_path}/_batch_{batch_id}"
        if not filesystem.exists(spark, marker_path):
            self.read(spark, hours).write.parquet(snapshot_path, mode="overwrite")
            filesystem.touch(spark, marker_path)
        return read_parquet(spark, snapshot_path, self.schema)

    def replace(self, df: DataFrame, hours: Iterable[int]) -> None:
        """Overwrite the given hour partitions with the rows of ``df`` that belong to them."""
        hours = sorted(hours)
        filtered_df = self._placed(df).filter(
            f"{HOUR_COLUMN} IN ({', '.join(map(str, hours)) or 'null'})"
        )
        self.warehouse.store(filtered_df, self.name, HOUR_COLUMN, hours, bulky=True)

    def upsert(
        self,
        updates_df: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> PartitionUpdate:
        """Upsert ``updates_df``, using ``merge_fn`` to reduce old and new rows to one per key."""
        hours = self.hours_of(updates_df)
        snapshot_df = self.begin(updates_df.sparkSession, batch_id, hours)
        self.replace(
            merge_fn(snapshot_df.select(*updates_df.columns).unionByName(updates_df)),
            hours,
        )
        return PartitionUpdate(hours, snapshot_df)

    def _placed(self, df: DataFrame) -> DataFrame:
        event_time = as_column(self.time).cast("timestamp_ntz")
        epoch_hour = F.unix_date(as_date(event_time)) * HOURS_PER_DAY + F.hour(
            event_time
        )
        return df.withColumn(HOUR_COLUMN, clamp(epoch_hour, *_EPOCH_HOUR_BOUNDS))
