"""Streaming table sinks with exactly-once semantics across restarts and failures."""

from collections.abc import Callable, Mapping
from functools import partial
from threading import Event, Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.quality.profiles import expect
from starmill.sources import files
from starmill.sources.table import Table
from starmill.streaming.runner import run_stream

# A single stream or a mapping of named streams. Each has its own checkpoint, so more can be added later.
Streams = DataFrame | Mapping[str, DataFrame]


def run_foreach_batch(
    streams: Streams,
    table: Table,
    write_batch: Callable[[DataFrame, str], object],
    stop_event: Event | None = None,
) -> None:
    """Run streams checkpointed under `table`, calling `write_batch` serially with each micro-batch and its name.

    After a failure, the last batch is replayed under the same name. Streaming aggregations emit only updated rows.
    A failing stream sets `stop_event`, which stops the others.
    """
    generation = _get_checkpoint_generation(table)
    write_lock = Lock()

    def process_batch(source: str, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"{generation}.{source}.{batch_id}"
        with write_lock:
            if table.has_batch(batch_name):
                # The table skips replayed batches, but Spark only commits state if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            write_batch(batch_df, batch_name)

    def run_query(source: str, stream: DataFrame) -> None:
        writer = stream.writeStream.outputMode("update").foreachBatch(
            partial(process_batch, source)
        )
        try:
            run_stream(
                table.spark,
                writer,
                f"{_get_checkpoint_path(table, generation)}/{source}",
                stop_event,
            )
        finally:
            if stop_event:
                stop_event.set()

    named_streams = streams if isinstance(streams, Mapping) else {"stream": streams}
    run_concurrently(
        table.spark,
        *(
            partial(run_query, source, stream)
            for source, stream in named_streams.items()
        ),
    )


def append_stream(
    streams: Streams, table: Table, stop_event: Event | None = None
) -> None:
    """Append every row of the streams to a table."""
    run_foreach_batch(streams, table, table.append, stop_event)


def upsert_stream(
    stream: DataFrame, table: Table, stop_event: Event | None = None
) -> None:
    """Upsert the results of a streaming aggregation that is grouped by the table's key."""
    run_foreach_batch(stream, table, table.upsert, stop_event)


def append_monitored(
    streams: Streams,
    table: Table,
    expectations: Mapping[str, str],
    counts_table: Table,
    stop_event: Event | None = None,
) -> None:
    """Append all rows, even those that fail expectations, and record per-batch pass/fail counts in `counts_table`."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Checking the stored batch reads only the required columns and gives the same counts on replay.
        counts_df = expect(table.append(batch_df, batch_name), expectations)
        metadata_columns = {
            "table_name": F.lit(table.spec.name),
            "batch": F.lit(batch_name),
        }
        counts_table.append(
            counts_df.withColumns(metadata_columns), f"{table.spec.name}.{batch_name}"
        )

    run_foreach_batch(streams, table, write_batch, stop_event)


def get_expectation_totals(
    table: Table, expectations: Mapping[str, str], counts_table: Table
) -> DataFrame:
    """Sum the counts recorded by `append_monitored` per expectation since the last reset, defaulting to zero."""
    is_current_generation = (F.col("table_name") == table.spec.name) & F.col(
        "batch"
    ).startswith(f"{_get_checkpoint_generation(table)}.")
    recorded_df = (
        counts_table.read()
        .filter(is_current_generation)
        .select("expectation", "passed", "failed")
    )
    counts_df = recorded_df.unionByName(expect(table.empty(), expectations))
    return counts_df.groupBy("expectation").agg(
        F.sum("passed").alias("passed"), F.sum("failed").alias("failed")
    )


def reset_sink(table: Table) -> None:
    """Truncate a table and reset its checkpoints so the source is reprocessed. Retry this call if it fails."""
    table.replace(table.empty())
    files.make_folder(
        table.spark, _get_checkpoint_path(table, _get_checkpoint_generation(table) + 1)
    )


def _get_checkpoint_generation(table: Table) -> int:
    """Return the current checkpoint generation. Each reset starts a new generation in its own folder."""
    folders = files.glob(table.spark, f"{table.folder}/progress/*")
    return max((int(folder.rpartition("/")[2]) for folder in folders), default=1)


def _get_checkpoint_path(table: Table, generation: int) -> str:
    return f"{table.folder}/progress/{generation}"
