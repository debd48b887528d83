"""Deterministic deduplication, independent of input row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *aggregates: Column,
    prunable: bool = False,
) -> DataFrame:
    """Return `keys` and `order_by` of the greatest row per key by `order_by`. Nulls sort lowest; null keys are equal.

    Partial aggregation removes duplicates before the shuffle, so a heavily duplicated key does not cause skew.
    Additional `aggregates` are computed over all of a key's rows in the same shuffle.

    With `prunable`, each column's aggregate depends only on itself and the preceding `order_by` columns. Spark can
    then prune unused tie-breakers from the scan and shuffle, at an extra cost to queries that use them all.
    """
    orderings = (
        order_by[: index + 1] if prunable else order_by
        for index in range(len(order_by))
    )
    max_row_values = (
        _max_row_value(column, order)
        for column, order in zip(order_by, orderings, strict=True)
    )
    # Struct aggregates are sort-based. A leading hash resolves nearly every comparison on the 8-byte sort prefix.
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*max_row_values, *aggregates)
        .drop("_hash")
    )


def _max_row_value(column: str, order_by: Sequence[str]) -> Column:
    """Return `column` from the greatest row. Spark computes one shared aggregate for columns with the same ordering."""
    if len(order_by) == 1:
        return F.max(column).alias(column)
    return F.expr(
        f"max(struct({', '.join(f'`{name}`' for name in order_by)})).`{column}` AS `{column}`"
    )
