"""Read landed files as rows (``file_name``, ``landed_at``, ``file_bytes``) and parse file names."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerline import filesystem
from towerline.functions.times import NETWORK_ZONE, to_local_time
from towerline.scratch import as_lookup
from towerline.sources.tables import PartitionFolders, read_stored_table

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _to_deliveries(files: DataFrame, zone: str) -> DataFrame:
    """Select delivery columns. The name comes from file metadata, so filters on it prune files."""
    return files.select(
        "_metadata.file_name",
        to_local_time("modificationTime", zone).alias("landed_at"),
        F.col("content").alias("file_bytes"),
    )


def read_landing_folder(
    spark: SparkSession, folder: str, zone: str = NETWORK_ZONE
) -> DataFrame:
    """Read all files under a folder, using each file's modification time as ``landed_at``."""
    files = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    return _to_deliveries(files, zone)


def stream_landing_folder(
    spark: SparkSession, folder: str, zone: str = NETWORK_ZONE
) -> DataFrame:
    """Stream the files under a folder, oldest first, regardless of file age."""
    files = spark.readStream.load(
        folder,
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )
    return _to_deliveries(files, zone)


def read_partitioned_files(
    spark: SparkSession,
    path: str,
    partition_schema: str,
    folders: PartitionFolders = None,
) -> DataFrame:
    """Read the ``path``, ``file_bytes`` and partition columns of each file in a table."""
    if folders is None:
        folders = [name for name in filesystem.list_names(spark, path) if "=" in name]
    files = read_stored_table(
        spark,
        path,
        f"{_BINARY_FILE_SCHEMA}, {partition_schema}",
        folders,
        format="binaryFile",
    )
    return files.drop("modificationTime", "length").withColumnRenamed(
        "content", "file_bytes"
    )


def scan_with_path_fields(
    df: DataFrame, pattern: str, field_positions: Mapping[str, int]
) -> DataFrame:
    """Keep rows whose ``file_name`` matches, and add its underscore-separated parts as columns.

    ``field_positions`` maps each new column to the 1-based position of its part.
    """
    stem = F.substring_index("file_name", ".", 1)
    field_cols = {
        name: F.substring_index(F.substring_index(stem, "_", position), "_", -1)
        for name, position in field_positions.items()
    }
    return df.filter(F.col("file_name").rlike(pattern)).withColumns(field_cols)


def deduplicate_deliveries(
    deliveries: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Keep one delivery per file: the earliest if ``agg_func`` is ``F.min``, latest if ``F.max``.

    Deliveries are selected on name and timestamp alone, and the result filters the scan of file
    contents. Only duplicates with the same ``landed_at`` need a shuffle to break the tie.
    """
    dedup_lookup = as_lookup(
        deliveries.groupBy("file_name", "landed_at")
        .count()
        .groupBy("file_name")
        .agg(
            agg_func(F.struct("landed_at", "count")).alias("_chosen"),
            F.sum("count").alias("all"),
        )
        .filter(F.col("all") > 1)
        .drop("all")
    )
    is_discarded = (F.col("_chosen.landed_at") != F.col("landed_at")).eqNullSafe(True)
    is_tied = (F.col("_chosen.count") > 1).eqNullSafe(True)
    selected_df = deliveries.join(dedup_lookup, "file_name", "left").filter(
        ~is_discarded
    )
    if not dedup_lookup.filter(is_tied).isEmpty():
        selected_df = selected_df.filter(~is_tied).union(
            selected_df.filter(is_tied).dropDuplicates(["file_name"])
        )
    return selected_df.select(*deliveries.columns)
