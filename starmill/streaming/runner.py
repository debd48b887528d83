"""Lifecycle management for streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Event, Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

TRIGGER_INTERVAL = "30 seconds"

# State that is never evicted outgrows the executor heap, so default to RocksDB unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    stop_event: Event | None = None,
    trigger_interval: str = TRIGGER_INTERVAL,
) -> None:
    """Process all available data and stop. Progress is committed to `checkpoint_path` after each batch is written.

    If `stop_event` is given, first run a micro-batch every `trigger_interval` until the event is set. A final
    `availableNow` run then processes any data that arrived since the last batch.
    """
    writer = writer.option("checkpointLocation", checkpoint_path)
    if stop_event is not None:
        with _managed_query(
            spark, writer.trigger(processingTime=trigger_interval)
        ) as query:
            _wait_for(query, stop_event.is_set)
            # Stopping the query would interrupt the in-flight batch, so let it finish first.
            last_batch_id = _get_last_batch_id(query)
            _wait_for(
                query,
                lambda: not query.status["isTriggerActive"]
                or _get_last_batch_id(query) != last_batch_id,
            )
    with _managed_query(spark, writer.trigger(availableNow=True)) as query:
        query.awaitTermination()


@contextmanager
def _managed_query(
    spark: SparkSession, writer: DataStreamWriter
) -> Iterator[StreamingQuery]:
    # A query copies the session config at startup, so the defaults can be unset as soon as it has started.
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            query = writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
    try:
        yield query
    finally:
        query.stop()


def _wait_for(query: StreamingQuery, condition: Callable[[], bool]) -> None:
    """Block until the condition is true or the query terminates. Raise if the query fails."""
    while not condition() and not query.awaitTermination(1):
        pass


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress["batchId"] if progress else None
