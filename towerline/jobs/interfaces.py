"""Jobs that load router interface samples and track description changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline.days import Days
from towerline.operators.periods import (
    date_array,
    collect_distinct_periods,
    filter_period,
    filter_dates,
)
from towerline.plans import interfaces
from towerline.scratch import run_concurrently, staged, staging_scope
from towerline.sinks.partitioned import write_parquet
from towerline.sinks.targets import Target
from towerline.sinks.warehouse import Warehouse
from towerline.sources.tables import read_parquet

_HISTORY_SCHEMA = """
    devif bigint, valid_from date, valid_to date, devname string, ifname string, ifalias string
"""


def load_link_samples(
    traffic: DataFrame, target: Target, warehouse: Warehouse, days: Days | None = None
) -> DataFrame:
    """Append monitored link samples for ``days`` to ``target`` and return its updated contents."""
    validated = interfaces.validate_samples(filter_period(traffic, "file_date", days))
    samples = interfaces.link_samples(validated)
    rejected = validated.filter(F.col("reason").isNotNull()).drop("local_time")
    run_concurrently(
        traffic.sparkSession,
        lambda: target.append(samples),
        lambda: write_parquet(
            rejected, warehouse.quarantine("link_samples"), "file_date", days
        ),
    )
    return target.read(traffic.sparkSession, samples.schema)


def publish_interface_changes(
    snapshots: DataFrame,
    traffic: DataFrame,
    warehouse: Warehouse,
    days: Days | None = None,
) -> DataFrame:
    """Write the changes between each snapshot in ``days`` and the previous snapshot."""
    changes = interfaces.detect_description_changes(snapshots, traffic, days)
    return warehouse.store(changes, "interface_changes", "change_date", days)


class InterfaceHistory:
    """SCD Type 2 history of interface descriptions, with one validity interval per description.

    Closed intervals are immutable and partitioned by ``valid_to``. Open intervals are rewritten by
    each merge. A merge commits by appending its dates to the commit log as its last step, so a
    partial failure leaves the history unchanged.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse) -> None:
        self._spark = spark
        self._root = warehouse.table("interface_history")

    def _merged_days(self) -> list[date]:
        commit_log = read_parquet(
            self._spark, f"{self._root}/merged", "snapshot_date date"
        )
        return collect_distinct_periods(commit_log, "snapshot_date")

    def _open_folder(self, days: list[date]) -> str:
        return f"{self._root}/open/{max(days, default='initial')}"

    def read(self) -> DataFrame:
        days = self._merged_days()
        closed_intervals = read_parquet(
            self._spark, f"{self._root}/closed", _HISTORY_SCHEMA
        )
        open_intervals = read_parquet(
            self._spark, self._open_folder(days), _HISTORY_SCHEMA
        )
        return filter_dates(closed_intervals, "valid_to", days).unionByName(
            open_intervals
        )

    @staging_scope()
    def merge(self, snapshots: DataFrame) -> None:
        """Merge the snapshots of new dates, which must be later than every date already merged."""
        merged_days = self._merged_days()
        new_days = sorted(
            set(collect_distinct_periods(snapshots, "snapshot_date")) - set(merged_days)
        )
        if not new_days:
            return
        if merged_days and new_days[0] < merged_days[-1]:
            raise ValueError(
                f"snapshot {new_days[0]} comes after {merged_days[-1]} was merged; rebuild"
            )

        open_intervals = read_parquet(
            self._spark, self._open_folder(merged_days), _HISTORY_SCHEMA
        )
        intervals = staged(
            interfaces.extend_history(open_intervals, snapshots, new_days)
        )
        is_closed = F.col("valid_to").isNotNull()
        write_parquet(
            intervals.filter(is_closed), f"{self._root}/closed", "valid_to", new_days
        )
        intervals.filter(~is_closed).write.parquet(
            self._open_folder(new_days), mode="overwrite"
        )
        log_entries = self._spark.range(1, numPartitions=1).select(
            F.explode(date_array(new_days))
        )
        log_entries.toDF("snapshot_date").write.parquet(
            f"{self._root}/merged", mode="append"
        )
