"""Date and timestamp differences. All functions return null if any argument is null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    datediff,
    expr,
    floor,
    least,
    lit,
    trunc,
    weekday,
    when,
)


def days_between(start: Column, end: Column, include_end: Column | bool) -> Column:
    """Return the signed calendar days from ``start`` to ``end``, plus one if ``include_end``."""
    return datediff(end, start) + lit(include_end).cast("bigint")


def business_days(start: Column, end: Column, include_end: Column | bool) -> Column:
    """Count weekdays from ``start`` to ``end`` inclusive, minus one unless ``include_end``.

    The day is subtracted even if the range ends on a weekend or is reversed, so the result can be
    -1. Use ``weekdays_until`` for a true end-exclusive count.
    """
    return weekdays_until(start, date_add(end, 1)) + lit(include_end).cast("bigint") - 1


def weekdays_until(start: Column, end: Column) -> Column:
    """Count weekdays in the half-open range ``[start, end)`` in constant time."""
    whole_weeks = floor((datediff(end, start) + weekday(start)) / 7)
    count = (
        5 * whole_weeks
        + _weekdays_since_week_start(end)
        - _weekdays_since_week_start(start)
    )
    return when(end < start, 0).otherwise(count)


def _weekdays_since_week_start(day: Column) -> Column:
    return least(weekday(day), lit(5))


def minute_ordinal(timestamp: Column) -> Column:
    """Return whole minutes from 0001-01-01 to a TIMESTAMP_NTZ, regardless of session time zone."""
    elapsed = timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return elapsed.cast("interval minute").cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Count minute boundaries between two TIMESTAMP_NTZ values: 10:00:59 to 10:01:00 is one."""
    return minute_ordinal(end) - minute_ordinal(start)


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")
