"""Utilities for running NumPy code on a DataFrame's Arrow batches in size-bounded chunks."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.llm import arrays
from starmill.llm.columns import unused_column_name

ColumnData = Mapping[str, Any]

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 18
_SUM_SLICES = 1024
# Spark's 64 MB default costs each task several times that in off-heap memory, with no benefit once batches are chunked.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def chunk_slices(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a string or binary column into slices of at most `chunk_bytes`. An oversized value gets its own slice."""
    return arrays.slice_by_weight(
        pc.binary_length(column).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def add_text_columns(
    df: DataFrame,
    text: Column,
    compute_fn: Callable[[pa.Array], ColumnData],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_fn` to each chunk of texts.

    Only the text column is sent to the Python workers. Existing columns with the same names are replaced.
    """
    spark_schema, arrow_schema = _prepare_session_and_schema(df.sparkSession, schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        batches = (
            _to_record_batch(compute_fn(texts[chunk]), arrow_schema)
            for chunk in chunk_slices(texts, chunk_bytes)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so Spark does not duplicate the call in every filter on its result.
    udf = compute_columns.asNondeterministic()
    temp_column = unused_column_name(df)
    new_columns = {field: F.col(temp_column)[field] for field in spark_schema.names}
    return (
        df.withColumn(temp_column, udf(text.cast("string")))
        .withColumns(new_columns)
        .drop(temp_column)
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnData]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields mappings of column names to values."""
    spark_schema, arrow_schema = _prepare_session_and_schema(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in transform(batches)
        ),
        spark_schema,
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric keys so that no group spans batches. Groups must be of bounded size."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(
            np.flatnonzero(
                arrays.change_mask(*(batch[key].to_numpy() for key in keys))
            ).max(initial=0)
        )
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending:
        yield pending


def sum_over_texts(
    texts_df: DataFrame,
    accumulate_fn: Callable[[np.ndarray, pa.Array], None],
    shape: int | tuple[int, ...],
    dtype: type = np.int64,
    chunk_bytes: int = CHUNK_BYTES,
) -> np.ndarray:
    """Sum all rows into a fixed-shape array by calling `accumulate_fn(array, texts, *other_columns)` on each chunk.

    The text must be the first column. Each task's partial sum is split into slices that are reduced on the
    executors, so the driver collects a single array regardless of the number of tasks.
    """

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnData]:
        partial_sum = np.zeros(shape, dtype)
        for batch in batches:
            for chunk in chunk_slices(batch.column(0), chunk_bytes):
                accumulate_fn(partial_sum, *batch[chunk].columns)
        if partial_sum.any():
            yield {
                "piece": np.arange(_SUM_SLICES),
                "values": arrays.to_binary(partial_sum.ravel(), bounds),
            }

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnData]:
        sums = {}
        for batch in batches:
            for slice_id, values in zip(*batch.to_pydict().values(), strict=True):
                sums[slice_id] = sums.get(slice_id, 0) + np.frombuffer(values, dtype)
        yield {
            "piece": list(sums),
            "values": [values.tobytes() for values in sums.values()],
        }

    result = np.zeros(shape, dtype)
    schema = "piece int, values binary"
    bounds = np.linspace(0, result.size, _SUM_SLICES + 1).astype(np.int64)
    partial_sums_df = map_batches(texts_df, compute_partial_sums, schema).repartition(
        "piece"
    )
    for slice_id, values in map_batches(
        partial_sums_df, merge_partial_sums, schema
    ).collect():
        result.flat[bounds[slice_id] : bounds[slice_id + 1]] = np.frombuffer(
            values, dtype
        )
    return result


def _to_record_batch(columns: ColumnData, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _prepare_session_and_schema(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    """Configure the session for Arrow batch processing, preserving explicit settings, and parse the DDL schema."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Let local workers import the library from a source checkout without installing it.
        paths = [
            *sc.environment.get("PYTHONPATH", "").split(os.pathsep),
            str(Path(__file__).parents[2]),
        ]
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys(filter(None, paths))
        )
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)
