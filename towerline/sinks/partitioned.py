"""Date-partitioned Parquet and CSV writers that overwrite only the current run's partitions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from towerline import filesystem
from towerline.days import Days
from towerline.operators.cleaning import select_and_rename
from towerline.operators.combine import sort_report
from towerline.operators.periods import MAX_PUSHDOWN_DAYS
from towerline.sources.tables import CSV_OPTIONS, get_partition_folders, read_parquet

# Partition values that a run must overwrite, even if it produces no rows for them.
OwnedPartitions = Iterable[object] | None


def _overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    owned_partitions: OwnedPartitions,
    **options: str,
) -> list[str]:
    """Write ``df`` with dynamic partition overwrite and return the top-level folders written.

    Any of ``owned_partitions`` that receive no rows are truncated, so that no stale data from
    an earlier run remains.
    """
    observation = Observation()
    partition_values = F.array_join(
        F.collect_set(partition_cols[0]).cast("array<string>"), "\n"
    ).alias("values")
    df.observe(observation, partition_values).write.save(
        path,
        mode="overwrite",
        partitionBy=list(partition_cols),
        partitionOverwriteMode="dynamic",
        **options,
    )
    written_folders = sorted(
        get_partition_folders(partition_cols[0], observation.get["values"].splitlines())
    )
    for folder in set(
        get_partition_folders(partition_cols[0], owned_partitions or ())
    ).difference(written_folders):
        if filesystem.exists(df.sparkSession, f"{path}/{folder}"):
            df.drop(*partition_cols).limit(0).write.save(
                f"{path}/{folder}", mode="overwrite", **options
            )
    return written_folders


def _rebalance_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance so that small partitions get one file each and large ones span many tasks."""
    return df.hint("rebalance", *partition_cols)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_col: str,
    owned_partitions: OwnedPartitions = None,
    bulky: bool = False,
) -> DataFrame:
    """Write ``df`` partitioned by the date in ``partition_col`` and read the written rows back.

    Rows are rebalanced first to avoid small files. A ``bulky`` result with few ``owned_partitions``
    skips that shuffle, because each task already holds enough rows for each partition.
    """
    if (
        not bulky
        or owned_partitions is None
        or len(list(owned_partitions)) > MAX_PUSHDOWN_DAYS
    ):
        df = _rebalance_for_write(df, [partition_col])
    folders = _overwrite_partitions(
        df, path, [partition_col], owned_partitions, format="parquet"
    )
    return read_parquet(df.sparkSession, path, df.schema, folders)


def write_for_date_range(
    df: DataFrame, path: str, date_range: Days | None
) -> DataFrame:
    """Write a multi-day result to a folder named after its date range and read it back."""
    run_path = f"{path}/run={'all' if date_range is None else f'{date_range.first}..{date_range.last}'}"
    df.write.parquet(run_path, mode="overwrite")
    return read_parquet(df.sparkSession, run_path, df.schema)


def write_delimited(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    owned_partitions: OwnedPartitions = None,
    gzip: bool = True,
) -> None:
    """Write ``df`` as semicolon-delimited CSV files with a header."""
    options = {
        **CSV_OPTIONS,
        "format": "csv",
        "compression": "gzip" if gzip else "none",
    }
    _overwrite_partitions(
        _rebalance_for_write(df, partition_cols),
        path,
        partition_cols,
        owned_partitions,
        **options,
    )


def write_summary_extract(
    report: DataFrame,
    path: str,
    partition_col: str,
    sort_cols: Sequence[str],
    header_map: Mapping[str, str],
    owned_partitions: OwnedPartitions = None,
) -> None:
    """Write a human-readable CSV report, renamed by ``header_map`` and sorted across all files."""
    extract_df = select_and_rename(
        sort_report(report, partition_col, sort_cols),
        {partition_col: partition_col, **header_map},
    )
    _overwrite_partitions(
        extract_df, path, [partition_col], owned_partitions, format="csv", **CSV_OPTIONS
    )
