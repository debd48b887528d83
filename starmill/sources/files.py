"""Hadoop FileSystem helpers that work with any scheme Spark can read: local, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class FolderSummary(NamedTuple):
    """Total size and file count of a directory."""

    size_bytes: int
    files: int


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def summary(spark: SparkSession, folder: str) -> FolderSummary:
    """Return the total size and count of the files under a directory, without fetching their names."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    content_summary = file_system.getContentSummary(path)
    return FolderSummary(content_summary.getLength(), content_summary.getFileCount())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of each input file of `df`, including empty files that produce no rows."""
    # Pass the Java array straight back to Spark to avoid transferring the paths to Python.
    paths = F.lit(df._jdf.inputFiles())
    return df.sparkSession.range(1, numPartitions=1).select(
        F.explode(paths).alias("path")
    )


def hand_over(spark: SparkSession, file: str, folder: str) -> None:
    """Move a fully written file into `folder`, where it becomes visible atomically."""
    file_system, path = _resolve_hadoop_path(spark, file)
    if not file_system.rename(
        path, _resolve_hadoop_path(spark, f"{folder}/{path.getName()}")[1]
    ):
        raise OSError(f"Could not move {file} to {folder}.")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under `parent`. Only that directory is deleted when the application exits."""
    folder = qualify_path(spark, f"{parent.rstrip('/')}/starmill-{uuid.uuid4().hex}")
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory under `parent` and delete it when the context exits."""
    folder = make_temporary_folder(spark, parent)
    try:
        yield folder
    finally:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so catalogs and readers resolve it identically."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
