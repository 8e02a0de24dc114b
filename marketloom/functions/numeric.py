"""Sums, means and ratios with the null and NaN handling that the feature tables require."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    nanvl,
    try_divide,
    when,
)


def nan_to_null(col_name: str) -> Column:
    """Cast the column to double and replace NaN with null, so NaN cannot propagate into a mean."""
    return nanvl(col(col_name).cast("double"), lit(None))


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities (Spark orders NaN above infinity), and null for null."""
    return F.abs(value) < float("inf")


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the value to ``[lower, upper]``. A null value returns ``lower``."""
    return least(greatest(value, lit(lower)), lit(upper))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with a 0 of the same type."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return null_to_zero(F.sum(value))


def sum_money(value: Column | str) -> Column:
    """Sum the decimal amounts in a group exactly, then cast the result to double."""
    return total(value).cast("double")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal precision loss, returning null for a zero denominator."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values in a group."""
    return safe_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
