"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def filter_existing_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the paths that exist. All paths must be on the same file system."""
    if not paths:
        return []
    fs, _ = _resolve_path(spark, paths[0])
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    return [path for path in paths if fs.exists(path_cls(path))]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def delete(spark: SparkSession, directory: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    fs, hadoop_path = _resolve_path(spark, directory)
    fs.delete(hadoop_path, True)
