"""Review timestamp conversions and UTC date functions.

Everything is computed from the epoch, so dates and keys do not depend on the session time zone.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last millisecond of the year 9999. Larger values are typically microseconds sent by mistake.
MAX_EPOCH_MILLIS = 253_402_300_799_999
SECONDS_PER_DAY = 86_400
SUNDAY, SATURDAY = 1, 7
ZONED_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def epoch_millis_to_timestamp(
    epoch_millis: Column, precision: Literal["millis", "seconds"]
) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to `precision`, or null outside the years 1970 to 9999."""
    truncated_millis = {
        "millis": epoch_millis,
        "seconds": epoch_millis - epoch_millis % 1000,
    }[precision]
    return F.when(
        epoch_millis.between(0, MAX_EPOCH_MILLIS), F.timestamp_millis(truncated_millis)
    )


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit zone offset. Return null for any other string."""
    return F.when(text.rlike(ZONED_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC."""
    since_epoch = F.expr("INTERVAL '1' SECOND") * F.unix_seconds(timestamp)
    return (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.day(date)


def month_index(date: Column | str) -> Column:
    """Return the number of months since the year 0, for window frames that span calendar months."""
    return F.year(date) * 12 + F.month(date) - 1


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.dayofweek(date).isin(SUNDAY, SATURDAY)
