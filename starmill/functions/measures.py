"""Means and percentages for tables and dashboards, rounded to two decimal places with ties away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PLACES = 2


def rounded_mean(values: Column | str) -> Column:
    """Aggregate: return the rounded mean of the non-null values, or null if there are none."""
    return F.round(F.avg(values), DECIMAL_PLACES)


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the rounded ratio, or null if the denominator is zero."""
    return F.round(F.try_divide(numerator, denominator), DECIMAL_PLACES)


def percentage(numerator: Column, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is zero."""
    # Scaling before dividing leaves a single inexact floating-point operation, so exact ties still round correctly.
    return rounded_ratio(numerator * 100.0, denominator)


def percentage_where(condition: Column | str) -> Column:
    """Aggregate: return the percentage of rows that satisfy the condition. A null condition counts as false."""
    return percentage(F.count_if(condition), F.count("*"))


def total(values: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))
