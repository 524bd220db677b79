"""Map dates to slots in the route cycle.

The source of truth is the first calendar row timestamped exactly at the date's midnight, even if that
row's weekday differs from the date's: after a holiday the routes run a day late.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import day_of, is_midnight, timestamp_literal
from routebook.functions.slots import (
    SLOT_COLUMNS,
    is_valid_slot,
    phase_code,
    slot_status,
    weekday_code,
)
from routebook.operators.keyed import first_per_key
from routebook.run import Period
from routebook.schemas import InputError


class Slot(NamedTuple):
    """A cycle week and a weekday, as encoded in the schedule."""

    phase: int
    day_of_week: int


def with_slot_codes(calendar: DataFrame) -> DataFrame:
    """Add ``day_of_week`` and ``phase`` codes to calendar rows. Unrecognised names map to null."""
    return calendar.withColumns(
        {"day_of_week": weekday_code("day_name"), "phase": phase_code("phase_name")}
    )


def fetch_slot(calendar: DataFrame, day: date) -> Slot:
    """Return the slot for a date. It is collected eagerly so that a run fails before reading any large table."""
    day_rows = with_slot_codes(
        calendar.where(F.col("calendar_ts") == timestamp_literal(day))
    )
    row = (
        day_rows.select("seq", "day_name", "phase_name", *SLOT_COLUMNS)
        .orderBy("seq")
        .first()
    )
    if row is None:
        raise InputError(f"route_calendar has no row for {day}")
    if row.day_of_week is None:
        raise InputError(
            f"route_calendar has the unknown weekday {row.day_name!r} for {day}"
        )
    if row.phase is None:
        raise InputError(
            f"route_calendar has the unknown phase {row.phase_name!r} for {day}"
        )
    return Slot(row.phase, row.day_of_week)


def get_calendar_days(
    calendar: DataFrame, period: Period, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate the period's calendar to one row per ``day``, with slot codes and a ``calendar_rows`` count."""
    df = period.rows_of(calendar, "calendar_ts").where(is_midnight("calendar_ts"))
    df = df.select(
        *scope_cols, day_of("calendar_ts").alias("day"), "seq", "day_name", "phase_name"
    )
    deduplicated = first_per_key(
        df, [*scope_cols, "day"], F.count("*").alias("calendar_rows")
    )
    return with_slot_codes(deduplicated).select(
        *scope_cols, "day", "calendar_rows", *SLOT_COLUMNS
    )


def get_route_days(calendar: DataFrame, period: Period) -> DataFrame:
    """Return the period's days that have a valid slot. With at most one row per date, this is safe to broadcast."""
    return (
        get_calendar_days(calendar, period)
        .where(is_valid_slot())
        .select("day", *SLOT_COLUMNS)
    )


def build_date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per ``day`` in the period."""
    day_offsets = spark.range(0, (period.last - period.first).days + 1, numPartitions=1)
    return day_offsets.select(
        F.date_add(F.lit(period.first), F.col("id").cast("int")).alias("day")
    )


def get_day_statuses(calendar: DataFrame, period: Period) -> DataFrame:
    """Return every ``day`` in the period with its slot codes and a ``status``: ``ok``, or why it has no slot."""
    days = build_date_spine(calendar.sparkSession, period).join(
        get_calendar_days(calendar, period), "day", "left"
    )
    return days.fillna({"calendar_rows": 0}).withColumn(
        "status", slot_status(F.col("calendar_rows") > 0)
    )
