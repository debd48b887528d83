"""Bronze layer: landed records with audit columns. No rows are dropped, trimmed or deduplicated."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.labels import empty_as_null
from starmill.functions.times import epoch_millis_to_timestamp
from starmill.operators.cleaning import label_from_file_name, coalesce_id
from starmill.schemas import CATEGORIES, DEFAULT_SOURCE


def to_bronze(landed_df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Conform events and bulk rows to one schema, filling null product ids from `asin` and categories from file names."""
    conformed = label_from_file_name(
        coalesce_id(landed_df, "product_id", ["asin"]), "category", CATEGORIES
    )
    with_event_time = conformed.withColumn(
        "event_datetime", epoch_millis_to_timestamp(F.col("timestamp"), "millis")
    )
    return add_audit_columns(
        _nullify_empty_category(with_event_time), F.col("data_source"), now
    )


def to_bronze_monitored(
    landed_df: DataFrame, source: str = DEFAULT_SOURCE, now: datetime | None = None
) -> DataFrame:
    """Convert events to bronze without filling missing values, so that expectations measure source data quality."""
    with_event_time = landed_df.withColumn(
        "event_datetime", epoch_millis_to_timestamp(F.col("timestamp"), "seconds")
    )
    return add_audit_columns(
        _nullify_empty_category(with_event_time), F.lit(source), now
    )


def add_audit_columns(
    df: DataFrame, source: Column, now: datetime | None = None
) -> DataFrame:
    """Add the source and load timestamp columns. The timestamp is `now` if given, otherwise the query or batch time."""
    return df.withColumns(
        {
            "_source": source,
            "_bronze_load_ts": F.lit(now) if now else F.current_timestamp(),
        }
    )


def _nullify_empty_category(df: DataFrame) -> DataFrame:
    # Empty partition values are read back as null, so normalize them now to keep rows unchanged by a round trip.
    return df.withColumn("category", empty_as_null(F.col("category")))
