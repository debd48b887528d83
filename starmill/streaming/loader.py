"""Ingest landing files into Bronze. Each file is loaded exactly once; folders can be added or omitted between runs."""

import hashlib
from collections.abc import Sequence
from threading import Event

from pyspark.sql import DataFrame

from starmill.plans.bronze import to_bronze, to_bronze_monitored
from starmill.quality.suites import EVENT_EXPECTATIONS
from starmill.schemas import NARROW_EVENT_SCHEMA, REVIEW_SCHEMA, Schema
from starmill.sources import files
from starmill.sources.inputs import FILES_PER_BATCH
from starmill.sources.landing import stream_landing
from starmill.streaming.sinks import (
    append_monitored,
    append_stream,
    get_expectation_totals,
    reset_sink,
)
from starmill.tables import EXPECTATION_COUNTS, REVIEWS_MONITORED, REVIEWS_RAW
from starmill.warehouse import Warehouse


def load_bronze(
    warehouse: Warehouse,
    extra_folders: Sequence[str] = (),
    *,
    stop_event: Event | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Append new files from the warehouse's landing folders and `extra_folders` to `reviews_raw`.

    Columns added with `Table.add_columns` are populated from the JSON fields of the same name in subsequent loads.
    """
    table = warehouse.table(REVIEWS_RAW)
    schema = {**REVIEW_SCHEMA, **table.added_columns()}
    raw_streams = _build_landing_streams(
        warehouse,
        extra_folders,
        schema,
        files_per_batch,
        following=stop_event is not None,
    )
    append_stream(
        {name: to_bronze(stream) for name, stream in raw_streams.items()},
        table,
        stop_event,
    )
    if not table.exists():
        table.replace(table.empty())


def load_bronze_monitored(
    warehouse: Warehouse,
    extra_folders: Sequence[str] = (),
    *,
    full_reset: bool = False,
    stop_event: Event | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append new files to `reviews_monitored` and return the table's pass/fail totals per expectation.

    `full_reset` truncates the table first and reloads every file.
    """
    table = warehouse.table(REVIEWS_MONITORED)
    counts_table = warehouse.table(EXPECTATION_COUNTS)
    if full_reset:
        reset_sink(table)
    raw_streams = _build_landing_streams(
        warehouse,
        extra_folders,
        NARROW_EVENT_SCHEMA,
        files_per_batch,
        following=stop_event is not None,
    )
    streams = {
        name: to_bronze_monitored(stream) for name, stream in raw_streams.items()
    }
    append_monitored(streams, table, EVENT_EXPECTATIONS, counts_table, stop_event)
    return get_expectation_totals(table, EVENT_EXPECTATIONS, counts_table)


def _build_landing_streams(
    warehouse: Warehouse,
    extra_folders: Sequence[str],
    schema: Schema,
    files_per_batch: int,
    following: bool,
) -> dict[str, DataFrame]:
    """Return one stream per landing folder, keyed by source name.

    Default folders have fixed names, which stay stable if the warehouse is moved. Extra folders use a path hash.
    """
    spark = warehouse.spark
    default_folders = {
        "files": warehouse.file_landing,
        "topic": warehouse.topic_landing,
    }
    for folder in default_folders.values() if following else ():
        files.make_folder(spark, folder)
    source_names = {
        folder: name
        for name, folder in default_folders.items()
        if files.exists(spark, folder)
    }
    for folder in (files.qualify_path(spark, folder) for folder in extra_folders):
        source_names.setdefault(
            folder, hashlib.sha256(folder.encode()).hexdigest()[:16]
        )
    return {
        name: stream_landing(spark, folder, schema, files_per_batch)
        for folder, name in source_names.items()
    }
