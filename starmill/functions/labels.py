"""Labels and keys derived from review fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sentiment(
    rating: Column, positive_from: float = 4, neutral_at: float = 3
) -> Column:
    """Map a star rating to a sentiment. Anything neither positive nor exactly neutral is negative, including 3.5."""
    return (
        F.when(rating >= positive_from, "positive")
        .when(rating == neutral_at, "neutral")
        .otherwise("negative")
    )


def find_first_label(text: Column, labels: Sequence[str]) -> Column:
    """Return the first of `labels` that the text contains (case-sensitive), or null if none matches."""
    return F.coalesce(*(F.when(text.contains(label), label) for label in labels))


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def surrogate_key(*columns: Column) -> Column:
    """Return the hex SHA-256 of the columns, cast to strings and joined with `|`."""
    return F.sha2(F.concat_ws("|", *(column.cast("string") for column in columns)), 256)
