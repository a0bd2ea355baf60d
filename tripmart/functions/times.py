"""Arithmetic on timezone-naive (wall-clock) timestamps.

Taxi meters report `timestamp_ntz`. Several of Spark's date functions convert such values through the
session time zone, which shifts timestamps that fall in a daylight saving gap. These helpers never do.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, make_date

from tripmart.functions.columns import ColumnOrName, as_column
from tripmart.functions.exact import floor_to, int_div

# Durations in microseconds, the unit returned by `to_micros`.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def interval(duration_micros: int) -> Column:
    """Build an interval literal from a duration in microseconds."""
    return expr(f"INTERVAL {duration_micros} MICROSECONDS")


def wall_clock(moment: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal."""
    return lit(moment.isoformat(" ")).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Convert a Python date to a date literal."""
    return lit(day.isoformat()).cast("date")


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: int = 1) -> Column:
    """Return the time from `start` to `end` in whole units (microseconds by default), truncated toward zero."""
    return int_div(as_column(end) - as_column(start), interval(unit))


def to_micros(moment: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the epoch."""
    return elapsed(expr(_EPOCH), moment)


def from_micros(epoch_micros: ColumnOrName) -> Column:
    """Convert microseconds since the epoch to a `timestamp_ntz`. The inverse of `to_micros`."""
    return expr(_EPOCH) + interval(1) * as_column(epoch_micros)


def period_start(moment: ColumnOrName, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period, such as the hour."""
    return from_micros(floor_to(to_micros(moment), period_micros))


def hour_number(moment: ColumnOrName) -> Column:
    """Convert a timestamp to hours since the epoch, rounded down."""
    return int_div(floor_to(to_micros(moment), HOUR), HOUR)


def day_of(moment: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(moment).cast("date")


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of a calendar month."""
    return make_date(year, month, lit(1))


def month_number(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return a sequential month index. Subtracting two indexes gives the number of months between them."""
    return as_column(year) * 12 + as_column(month)
