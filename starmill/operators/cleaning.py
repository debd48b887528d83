"""Row-level cleaning transformations. None requires a shuffle, and all support streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions import json_text
from starmill.functions.labels import empty_as_null, find_first_label
from starmill.functions.times import date_key, is_weekend
from starmill.schemas import Schema

CALENDAR_PARTS = {
    "date_key": date_key,
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "day": F.day,
    "day_of_week": F.dayofweek,
    "is_weekend": is_weekend,
}


def parse_objects(df: DataFrame, text: Column, schema: Schema) -> DataFrame:
    """Parse `text` into a `record` struct with the given schema, or null if it is not a single JSON object.

    Missing and mistyped fields become null without affecting the other fields. Unknown fields are ignored.
    """
    # The generator blocks predicate pushdown, so downstream filters reuse the result instead of parsing again.
    parsed = df.withColumn(
        "record", F.explode(F.array(json_text.parse_with_end_marker(text, schema)))
    )
    return parsed.withColumn("record", json_text.extract_parsed_object(F.col("record")))


def coalesce_id(df: DataFrame, target: str, fallbacks: Sequence[str]) -> DataFrame:
    """Fill a null id from the first non-null fallback column."""
    return df.withColumn(target, F.coalesce(target, *fallbacks))


def label_from_file_name(
    df: DataFrame, column: str, labels: Sequence[str]
) -> DataFrame:
    """Fill nulls in `column` with the first of `labels` found in the row's `file_name`."""
    return df.withColumn(
        column, F.coalesce(column, find_first_label(F.col("file_name"), labels))
    )


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`, using predicates that can be pushed down to the scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def filter_between(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows where `column` is between `low` and `high`, inclusive. Nulls and NaNs are dropped."""
    return df.filter(F.col(column).between(low, high))


def cast_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast columns to the types in `schema`. Values that cannot be cast become null instead of failing the job."""
    return df.withColumns(
        {
            column: F.col(column).try_cast(sql_type)
            for column, sql_type in schema.items()
        }
    )


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces, then convert empty strings to null."""
    return df.withColumns({column: empty_as_null(F.trim(column)) for column in columns})


def fill_defaults(df: DataFrame, defaults: Mapping[str, Column | str]) -> DataFrame:
    """Replace nulls with a constant or an expression per column."""
    return df.withColumns(
        {
            column: F.coalesce(column, F.lit(default))
            for column, default in defaults.items()
        }
    )


def add_calendar(df: DataFrame, date: Column, parts: Sequence[str]) -> DataFrame:
    """Add the named `CALENDAR_PARTS` of a date. `day_of_week` runs from 1 for Sunday to 7 for Saturday."""
    with_date = df.withColumn("_date", date)
    return with_date.withColumns(
        {part: CALENDAR_PARTS[part]("_date") for part in parts}
    ).drop("_date")
