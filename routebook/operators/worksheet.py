"""Build the daily worksheet: one verdict per customer scheduled on the previous workday."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.operators.calendar import fetch_slot
from routebook.operators.evidence import (
    aggregate_evidence,
    get_run_events,
    verdict_columns,
)
from routebook.operators.keyed import union_tables
from routebook.operators.schedule import stops_in_slot, with_territory
from routebook.run import Run
from routebook.schemas import WORKSHEET_COLUMNS, InputError, require_columns


def build_worksheet(
    stops: DataFrame,
    invoices: DataFrame,
    surveys: DataFrame,
    calendar: DataFrame,
    territories: DataFrame,
    run: Run,
) -> DataFrame:
    """Classify each scheduled customer as served, served recently, explained or missed.

    Each row contains all columns of the customer's first stop in the expected day's slot (including
    ``seq``, so the schedule order can be restored), all columns of that territory's first lookup
    row, and the verdict. Stops with a null customer ID are grouped into one row.

    The lookback window has no upper bound, so a backdated run also includes later invoices.
    Use ``operators.replay`` for point-in-time results.

    Raises:
        InputError: A required column is missing, an extra column conflicts with a worksheet column name,
            or the calendar has no slot for the expected day.
    """
    check_inputs(stops, invoices, surveys, calendar, territories)
    due_stops = stops_in_slot(stops, fetch_slot(calendar, run.expected_day))
    return assess_stops(due_stops, invoices, surveys, territories, run).drop("evidence")


def check_inputs(
    stops: DataFrame,
    invoices: DataFrame,
    surveys: DataFrame,
    calendar: DataFrame,
    territories: DataFrame,
) -> None:
    """Raise ``InputError`` if any input is missing a column required by the worksheet."""
    inputs = (stops, invoices, surveys, calendar, territories)
    for (table_name, required_cols), df in zip(
        WORKSHEET_COLUMNS.items(), inputs, strict=True
    ):
        require_columns(table_name, df, required_cols)


def assess_stops(
    due_stops: DataFrame,
    invoices: DataFrame,
    surveys: DataFrame,
    territories: DataFrame,
    run: Run,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build worksheet rows for ``due_stops``, including the ``evidence`` for each verdict.

    ``scope`` lists additional key columns, such as branch, for matching customers and territories.

    Stops, invoices and surveys are unioned and aggregated instead of joined. This takes a single
    shuffle, avoids join fan-out, and lets map-side aggregation reduce a hot key to one row per task.
    """
    verdict_cols = verdict_columns(F.lit(run.expected_day), run.lookback_days)
    for table_name, df in (("stops", due_stops), ("territories", territories)):
        for name in df.columns:
            if name.lower() in (*verdict_cols, "evidence"):
                raise InputError(
                    f"{table_name} has a column {name!r}, but the worksheet uses that name itself"
                )

    group_keys = [*scope, "customer_id"]
    stop_events = due_stops.select(
        *group_keys, F.col("seq").alias("stop_seq"), F.struct("*").alias("stop")
    )
    customers = (
        union_tables(stop_events, get_run_events(invoices, surveys, run, scope))
        .groupBy(*group_keys)
        .agg(
            F.min_by("stop", "stop_seq").alias("stop"),
            aggregate_evidence(F.lit(run.expected_day)),
        )
        .where(F.col("stop").isNotNull())
        .select("stop.*", "evidence")
    )
    return with_territory(customers, territories, scope).withColumns(verdict_cols)
