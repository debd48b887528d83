"""Fault injection helpers that simulate mid-write crashes and executor data loss."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from starmill.sources import files
from starmill.sources.table import TableSpec

FAILURE_POINTS = ("before", "after")


@contextmanager
def crash(moment: str, spec: TableSpec) -> Iterator[None]:
    """Inject a crash just before or after the table's commit marker is written, and expect the wrapped job to fail."""
    original_make_folder = files.make_folder

    def failing_make_folder(spark, folder: str) -> None:
        is_commit_marker = f"/{spec.name}/complete/" in folder
        if moment == "after" or not is_commit_marker:
            original_make_folder(spark, folder)
        if is_commit_marker:
            raise RuntimeError("planted crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planted crash"
    ):
        patch.setattr(files, "make_folder", failing_make_folder)
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_context = spark._jsc.sc()
    block_manager = spark_context.env().blockManager()
    spark_context.env().mapOutputTracker().removeOutputsOnExecutor(
        block_manager.blockManagerId().executorId()
    )
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        block_manager.master().removeRdd(rdd_id, False)


@contextmanager
def losing_executor_data(
    spark: SparkSession, every_seconds: float, times: int = 3
) -> Iterator[None]:
    """Simulate up to `times` executor losses while the wrapped job runs. Spark aborts a stage after four failures."""
    stop_event = Event()

    def inject_failures() -> None:
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                simulate_executor_loss(spark)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
