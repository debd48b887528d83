"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmill.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared directory, valid until the application exits."""
    return f"{_get_app_temp_folder(spark, _get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet on shared storage and read it back.

    This truncates the lineage like `DataFrame.checkpoint`, but also allows column pruning on later reads and gives
    the join planner accurate size statistics.
    """
    return _materialize(df, new_scratch_path(df.sparkSession, "checkpoint"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a job-scoped equivalent of `checkpoint_to_parquet` whose files are deleted when the context exits."""
    with files.temporary_folder(
        spark, _get_app_temp_folder(spark, _get_shared_folder(spark))
    ) as folder:
        yield lambda df: _materialize(df, f"{folder}/step-{uuid.uuid4().hex[:12]}")


def _materialize(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
    )


@functools.cache
def _get_app_temp_folder(spark: SparkSession, shared_folder: str) -> str:
    return files.make_temporary_folder(spark, shared_folder)
