"""Date arithmetic on local timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from routebook.functions.columns import ColumnOrName, column

CYCLE_DAYS = 28
FRIDAY = 4

# Offsets in days to the previous and next workday, indexed Monday to Sunday.
DAYS_SINCE_WORKDAY = (3, 1, 1, 1, 1, 1, 2)
DAYS_UNTIL_WORKDAY = (1, 1, 1, 1, 3, 2, 1)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def days(num_days: Column | int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return F.expr("INTERVAL 24 HOURS") * num_days


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return column(timestamp).cast("date")


def day_start(timestamp: ColumnOrName) -> Column:
    """Return the start-of-day timestamp for a date or timestamp."""
    return day_of(timestamp).cast("timestamp_ntz")


def is_midnight(timestamp: ColumnOrName) -> Column:
    """Check whether a timestamp is midnight. Only invoices and surveys dated at midnight can match a visit."""
    return column(timestamp) == day_start(timestamp)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(timestamp) + F.expr("INTERVAL 1 HOUR") * F.hour(timestamp)


def week_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(day_of(timestamp), F.weekday(day_of(timestamp)))


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def cycle_start(timestamp: ColumnOrName, origin: date) -> Column:
    """Return the first day of the route cycle containing a date, with cycle starts aligned to ``origin``."""
    day = day_of(timestamp)
    return F.date_sub(day, F.pmod(F.datediff(day, F.lit(origin)), F.lit(CYCLE_DAYS)))


def is_workday(timestamp: ColumnOrName) -> Column:
    """Check whether a date falls on Monday to Friday. Holidays are not excluded."""
    return F.weekday(day_of(timestamp)) <= FRIDAY


def previous_workday(timestamp: ColumnOrName) -> Column:
    """Return the last workday (Monday to Friday) before a date."""
    day = day_of(timestamp)
    return F.date_sub(day, F.lit(list(DAYS_SINCE_WORKDAY))[F.weekday(day)])


def next_workday(timestamp: ColumnOrName) -> Column:
    """Return the first workday (Monday to Friday) after a date."""
    day = day_of(timestamp)
    return F.date_add(day, F.lit(list(DAYS_UNTIL_WORKDAY))[F.weekday(day)])


def next_run_time(timestamp: ColumnOrName, time_of_day: time) -> Column:
    """Return the time of the run that processes a date: ``time_of_day`` on the next workday."""
    since_midnight = F.lit(time_of_day.isoformat()).cast("interval hour to second")
    return day_start(next_workday(timestamp)) + since_midnight
