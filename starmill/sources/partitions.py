"""Encode arbitrary partition values as directory names.

Values that are not valid directory names go to a shared overflow partition and are preserved in an overflow column.
"""

from collections.abc import Iterable, Sequence
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame

from starmill.schemas import Schema

# Escaping can triple a value's length, and file systems limit names to 255 bytes.
MAX_VALUE_BYTES = 64

_OVERFLOW_PARTITION = "__UNFIT_VALUE__"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionLayout(Protocol):
    """A table's schema and partition columns."""

    columns: Schema
    partition_by: tuple[str, ...]


def get_overflow_columns(layout: PartitionLayout) -> Schema:
    """Return one overflow column for each string partition column."""
    return {
        f"_whole_{name}": "string" for name in _get_string_partition_columns(layout)
    }


def build_partition_values_sql(layout: PartitionLayout, prefix: str = "") -> list[str]:
    """Build SQL expressions for the encoded partition values, aliased as `prefix` plus the column name."""
    encoded_exprs = {
        name: f"if({_build_overflow_condition(name)}, '{_OVERFLOW_PARTITION}', nullif({name}, ''))"
        for name in _get_string_partition_columns(layout)
    }
    return [
        f"{encoded_exprs.get(name, name)} AS {prefix}{name}"
        for name in layout.partition_by
    ]


def build_partition_name_sql(layout: PartitionLayout) -> str:
    """Build a SQL expression that hashes the encoded partition values into a short partition name."""
    return f"md5(to_json(struct({', '.join(layout.partition_by)})))"


def encode_partition_columns(df: DataFrame, layout: PartitionLayout) -> DataFrame:
    """Encode partition values and add overflow columns in preparation for a write."""
    data_columns = (
        f"`{name}`" for name in df.columns if name not in layout.partition_by
    )
    overflow_exprs = (
        f"if({_build_overflow_condition(name)}, {name}, NULL) AS _whole_{name}"
        for name in _get_string_partition_columns(layout)
    )
    df = df.selectExpr(
        *data_columns, *overflow_exprs, *build_partition_values_sql(layout)
    )
    # Rebalance nested partitions so that every task does not write a small file to each. Spark splits large partitions.
    return (
        df.hint("rebalance", *layout.partition_by)
        if len(layout.partition_by) > 1
        else df
    )


def build_decoded_rows_sql(
    layout: PartitionLayout,
    relation: str,
    columns: Sequence[str],
    folders: Iterable[str],
) -> str:
    """Build a SQL relation exposing `columns` from `relation`, with overflow partition values restored.

    Any overflow partitions are scanned separately so that partition pruning still applies to the rest.
    """
    string_columns = _get_string_partition_columns(layout)
    if not string_columns or not any(
        f"={_OVERFLOW_PARTITION}" in folder for folder in folders
    ):
        return relation
    base_query = f"SELECT {', '.join(f'`{name}`' for name in columns)} FROM {relation}"
    is_overflow = " OR ".join(
        f"{name} <=> '{_OVERFLOW_PARTITION}'" for name in string_columns
    )
    decoded_exprs = (
        f"coalesce(_whole_{name}, {name})" if name in string_columns else f"`{name}`"
        for name in columns
    )
    return f"({base_query} WHERE NOT ({is_overflow}) UNION ALL SELECT {', '.join(decoded_exprs)} FROM {relation} WHERE {is_overflow})"


def parse_partition_values(folder: str, depth: int) -> dict[str, str | None]:
    """Parse partition values from the last `depth` segments of a path."""
    pairs = (segment.split("=", 1) for segment in folder.split("/")[-depth:])
    return {
        name: None if value == _NULL_PARTITION else unquote(value)
        for name, value in pairs
    }


def _get_string_partition_columns(layout: PartitionLayout) -> list[str]:
    return [name for name in layout.partition_by if layout.columns[name] == "string"]


def _build_overflow_condition(name: str) -> str:
    return f"octet_length({name}) > {MAX_VALUE_BYTES} OR contains({name}, chr(0)) OR {name} IN ('{_OVERFLOW_PARTITION}', '{_NULL_PARTITION}')"
