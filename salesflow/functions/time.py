"""UTC calendar helpers that do not depend on the session time zone.

Timestamps are instants; these helpers derive UTC dates, months and day
differences from their microsecond values, so results are the same whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_SECOND = 1_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def micros_between(end: Column, start: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def days_between(end: Column, start: Column) -> Column:
    """(end - start) in days as a double."""
    return micros_between(end, start) / F.lit(float(MICROS_PER_DAY))


def hours_between(end: Column, start: Column) -> Column:
    """(end - start) in hours as a double."""
    return micros_between(end, start) / F.lit(float(MICROS_PER_HOUR))


def whole_days_between(end: Column, start: Column) -> Column:
    """Whole days from start to end, rounded down (negative allowed)."""
    return F.floor(micros_between(end, start) / F.lit(MICROS_PER_DAY)).cast("int")


def date_midnight_utc(d: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def add_days(ts: Column, days: Column) -> Column:
    """Timestamp plus a whole number of 24-hour days."""
    return F.timestamp_micros(F.unix_micros(ts) + days.cast("long") * F.lit(MICROS_PER_DAY))


def month_index(d: Column) -> Column:
    """Months since year 0 of a date, for whole-month differences."""
    return F.year(d) * 12 + F.month(d)
