"""Column expressions for route cycle slots. A slot is a phase (the week of the cycle) and a weekday."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from routebook.functions.columns import ColumnOrName, column

# Names used in the calendar. Each name's code is its 1-based position.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
PHASE_NAMES = ("One", "Two", "Three", "Four")

SLOT_COLUMNS = ("phase", "day_of_week")
PHASES = (1, 2, 3, 4)
WORKDAYS = (2, 3, 4, 5, 6)


def _name_to_code(names: Sequence[str], name: ColumnOrName) -> Column:
    position = F.array_position(F.lit(list(names)), column(name))
    return F.when(position > 0, position.cast("int"))


def weekday_code(day_name: ColumnOrName) -> Column:
    """Map ``Sunday`` through ``Saturday`` to 1-7, or return null if there is no exact match."""
    return _name_to_code(DAY_NAMES, day_name)


def phase_code(phase_name: ColumnOrName) -> Column:
    """Map ``One`` through ``Four`` to 1-4, or return null if there is no exact match."""
    return _name_to_code(PHASE_NAMES, phase_name)


def is_valid_slot() -> Column:
    """Check whether ``phase`` and ``day_of_week`` form a valid calendar slot. Never returns null."""
    in_range = F.col("phase").isin(*PHASES) & F.col("day_of_week").between(
        1, len(DAY_NAMES)
    )
    return F.col("phase").isNotNull() & F.col("day_of_week").isNotNull() & in_range


def is_workday_slot() -> Column:
    """Check whether the slot is valid and falls on Monday to Friday. Never returns null."""
    return is_valid_slot() & F.col("day_of_week").isin(*WORKDAYS)


def slot_status(has_calendar_row: Column) -> Column:
    """Return ``ok``, or a reason code if the calendar's ``phase`` and ``day_of_week`` do not resolve to a slot."""
    return (
        F.when(~has_calendar_row, "no_calendar_day")
        .when(F.col("phase").isNull() | F.col("day_of_week").isNull(), "unknown_word")
        .otherwise("ok")
    )
