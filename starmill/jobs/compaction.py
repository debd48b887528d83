"""Compaction of a table's small files into fewer large ones, clustered for data skipping."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.sources.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(
    table: Table, cluster_by: Sequence[str], target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite a table into files near the target size, sorted by `cluster_by` within each partition, and return it.

    This is also the only job that merges upserts and overwritten partitions into the base files. Readers see the old
    files until the new ones are fully written and verified to contain the same rows.
    """
    if not table.exists():
        raise LookupError(f"There is no table to compact in {table.folder}.")
    df = table.read()
    sort_columns = [*table.spec.partition_by, *cluster_by]
    # Break ties by each row's original position, so a skewed key can span many files even if its rows are identical.
    repartitioned_df = df.withColumn(
        "_place", F.monotonically_increasing_id()
    ).repartitionByRange(
        _num_range_partitions(table, df, target_file_bytes), *sort_columns, "_place"
    )

    def verify_fingerprint(written_df: DataFrame) -> None:
        expected, found = run_concurrently(
            table.spark,
            lambda: _compute_fingerprint(df),
            lambda: _compute_fingerprint(written_df),
        )
        if found != expected:
            raise RuntimeError(
                f"Compacting {table.spec.name} changed its rows: expected {expected}, found {found}."
            )

    return table.rewrite(
        repartitioned_df.sortWithinPartitions(*sort_columns).drop("_place"),
        verify_fingerprint,
    )


def _num_range_partitions(table: Table, df: DataFrame, target_file_bytes: int) -> int:
    """Return the number of range partitions for the target file size, capped so that the file count cannot grow."""
    summary = table.summary()
    partition_by = table.spec.partition_by
    num_table_partitions = (
        df.select(*partition_by).distinct().count() if partition_by else 1
    )
    # Each table partition after the first can split one range partition into two files.
    return max(
        1,
        min(
            math.ceil(summary.size_bytes / target_file_bytes),
            summary.files - num_table_partitions + 1,
        ),
    )


def _compute_fingerprint(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of the rows."""
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    row_hash = F.xxhash64(*df.columns, *(F.isnull(column) for column in df.columns))
    return df.agg(
        F.count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(38, 0)")).alias("checksum"),
    ).first()
