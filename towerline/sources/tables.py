"""Readers for Parquet and CSV tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from towerline import filesystem
from towerline.functions.columns import quoted
from towerline.schemas import TABLE_SCHEMAS

Schema = str | StructType
PartitionFolders = Iterable[str] | None

# Semicolon-delimited CSV with a header, spreadsheet-style quoting and whitespace preserved.
CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw feed ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw feed as a file stream, oldest file first, regardless of file age."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.is_file(spark, table_path(folder, name)):
        # The file stream source only accepts a single file if its path is a glob pattern.
        name = f"{{{name}}}"
    return reader.parquet(table_path(folder, name))


def get_partition_folders(
    column: str, values: Iterable[object] | None
) -> list[str] | None:
    """Return the partition folder names for the given values; None means all partitions."""
    return None if values is None else [f"{column}={value}" for value in values]


def read_stored_table(
    spark: SparkSession,
    path: str,
    schema: Schema,
    partition_folders: PartitionFolders,
    **options: object,
) -> DataFrame:
    """Read a table in ``schema`` column order, or return an empty DataFrame if it doesn't exist.

    If ``partition_folders`` is given, only those are listed, so a long history adds no overhead.
    """
    empty_df = create_empty_df(spark, schema)
    paths = (
        [path]
        if partition_folders is None
        else [f"{path}/{folder}" for folder in partition_folders]
    )
    existing_paths = filesystem.filter_existing_paths(spark, paths)
    if not existing_paths:
        return empty_df
    stored_df = spark.read.load(existing_paths, schema=schema, basePath=path, **options)
    return stored_df.selectExpr(*map(quoted, empty_df.columns))


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: Schema,
    partition_folders: PartitionFolders = None,
) -> DataFrame:
    return read_stored_table(spark, path, schema, partition_folders, format="parquet")


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: Schema,
    partition_folders: PartitionFolders = None,
    header: bool = True,
) -> DataFrame:
    """Read plain or gzipped semicolon-delimited CSV files, matching columns by position."""
    options = {**CSV_OPTIONS, "format": "csv", "multiLine": True, "header": header}
    return read_stored_table(spark, path, schema, partition_folders, **options)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(struct_type).alias("row"))
        .select("row.*")
    )
