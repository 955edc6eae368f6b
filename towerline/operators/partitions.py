"""Repartitioning that scales the number of tasks with the row count."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.towerline.taskRows"
DEFAULT_TASK_ROWS = 250_000


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed for ``rows`` rows, at least one."""
    return max(
        1, ceil(rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))))
    )


def spread(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated row count ``rows``.

    By default Spark never exceeds the session's shuffle partition count, and coalesces partitions
    by compressed size, which is a poor estimate of the memory that sorts and aggregations need.
    """
    spark = df.sparkSession
    num_tasks = estimate_task_count(spark, rows)
    if num_tasks == 1:
        return df.repartition(*keys)
    return df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), *keys)
