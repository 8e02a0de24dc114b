"""Date and time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    expr,
    floor,
    lit,
    lpad,
    make_date,
    pmod,
    year,
)

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would apply the local time zone."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def microseconds_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col - start_col`` in signed whole microseconds, or null if either is null.

    Uses plain subtraction because ``timestampdiff`` applies the session time zone and is off by an
    hour across a daylight saving transition.
    """
    return call_function(
        "div", col(end_col) - col(start_col), expr("INTERVAL 1 MICROSECOND")
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return :func:`microseconds_between` in fractional seconds."""
    return microseconds_between(start_col, end_col) / 1e6


def days_between(start_col: str, end_col: str) -> Column:
    """Return :func:`microseconds_between` in fractional days."""
    return microseconds_between(start_col, end_col) / (SECONDS_PER_DAY * 1e6)


def month_index(timestamp_col: str) -> Column:
    """Encode the year and month as one integer, so that consecutive months differ by 1."""
    return year(timestamp_col) * 12 + F.month(timestamp_col) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a :func:`month_index`."""
    return make_date(floor(index / 12).cast("int"), pmod(index, 12) + 1, lit(1))


def year_label(index: Column) -> Column:
    """Format a :func:`month_index` as ``YYYY``."""
    return lpad(floor(index / 12).cast("string"), 4, "0")


def month_label(index: Column) -> Column:
    """Format a :func:`month_index` as ``YYYY-MM``."""
    month = lpad((pmod(index, 12) + 1).cast("string"), 2, "0")
    return concat(year_label(index), lit("-"), month)
