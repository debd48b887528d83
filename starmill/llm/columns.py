"""Helpers for avoiding column name collisions and building join keys for rows with non-unique ids."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_working_{suffix}") not in existing_names
    )


def nest_columns(rows: DataFrame, /, **working_columns: Column) -> DataFrame:
    """Select the working columns and nest the original columns in a struct named `own` to avoid name collisions."""
    return rows.select(
        *(column.alias(name) for name, column in working_columns.items()),
        F.struct("*").alias("own"),
    )


def unnest_columns(rows: DataFrame, /, **new_columns: Column) -> DataFrame:
    """Restore the columns nested by `nest_columns` and add `new_columns`, replacing any with the same names."""
    original_columns = {
        name: F.col("own")[name] for name in rows.schema["own"].dataType.names
    }
    columns = {
        name.lower(): column.alias(name)
        for name, column in [*original_columns.items(), *new_columns.items()]
    }
    return rows.select(*columns.values())


def row_key(id_column: str, *content_columns: str | Column) -> Column:
    """Build a non-null join key that uses a content hash to distinguish rows with duplicate or null ids."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(*content_columns).alias("content")
    )
