"""Backfill a history table by replaying the daily job for past workdays."""

from __future__ import annotations

import logging
from datetime import datetime, time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.folders import Journal
from routebook.functions.dates import is_workday
from routebook.functions.slots import SLOT_COLUMNS
from routebook.operators.calendar import get_day_statuses
from routebook.operators.replay import replay_worksheets
from routebook.operators.schedule import deduplicate_slot_stops, with_region
from routebook.operators.worksheet import check_inputs
from routebook.run import DEFAULT_RUN, Period, Run
from routebook.schemas import InputError
from routebook.sinks.tables import StoredTable
from routebook.sources.tables import Tables
from routebook.workspace import materialize, resolve_output_dir

logger = logging.getLogger(__name__)

HISTORY_SCHEMA = (
    "expected_day date, customer_id bigint, territory string, region string, sale_made string, "
    "net_cases double, positive_sale int, last_sale_ts timestamp_ntz, last_sale_cases double, "
    "service_status string, outcome string"
)


class BackfillResult(NamedTuple):
    """Result of a backfill. Days are ISO dates, and ``skipped`` maps each skipped day to its reason."""

    table: StoredTable
    replayed: list[str]
    skipped: dict[str, str]


def worksheet_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Replay the daily job for every past workday into a history table, and return that table.

    Covers the run's history period and resumes where an earlier call stopped. With ``replace``,
    existing partitions are also recomputed.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    return backfill(
        Tables(spark, data_dir), run.history, resolved_dir, run, replace=replace
    ).table.read()


def backfill(
    tables: Tables,
    expected_days: Period,
    output_dir: str,
    run: Run,
    *,
    replace: bool = False,
    days_per_commit: int = 130,
) -> BackfillResult:
    """Write the worksheet for each workday in ``expected_days`` to ``output_dir/worksheet_backfill``.

    Days are committed in batches, half a year by default, and reruns process only missing partitions.
    With ``replace``, existing partitions in the period are also recomputed; those outside it are
    never modified. Days with no calendar slot are skipped, and the reason is logged and recorded in
    the table's ``_skipped`` directory; with ``replace``, their existing partitions are also dropped.

    To keep the rules consistent across partitions, all days use the time of day of the table's first run.

    Raises:
        InputError: A required column is missing, or the table was created with a different lookback.
    """
    stops, invoices, surveys, calendar, territories = tables.exports()
    check_inputs(stops, invoices, surveys, calendar, territories)
    table_dir = f"{output_dir}/worksheet_backfill"
    run = _resolve_run(Journal(tables.spark, f"{table_dir}/_settings"), run)
    table = StoredTable(tables.spark, table_dir, HISTORY_SCHEMA, "expected_day")
    workdays = get_day_statuses(calendar, expected_days).where(is_workday("day"))
    statuses = dict(sorted(workdays.select("day", "status").collect()))

    skipped = {
        day.isoformat(): status for day, status in statuses.items() if status != "ok"
    }
    for day, reason in skipped.items():
        logger.warning("no worksheet for %s: %s", day, reason)
    Journal(tables.spark, f"{table_dir}/_skipped").append(skipped)
    if replace and (stale_partitions := table.partitions & skipped.keys()):
        table.drop(stale_partitions)

    completed_days = set() if replace else table.partitions
    pending_days = [
        day
        for day, status in statuses.items()
        if status == "ok" and day.isoformat() not in completed_days
    ]
    stops = with_region(
        stops.select("seq", "customer_id", "territory", *SLOT_COLUMNS), territories
    )
    if len(pending_days) > days_per_commit:
        stops = materialize(deduplicate_slot_stops(stops).drop("stop_rows"))
    for start in range(0, len(pending_days), days_per_commit):
        batch = pending_days[start : start + days_per_commit]
        batch_period = Period(batch[0], batch[-1])
        worksheets = replay_worksheets(
            stops,
            invoices,
            surveys,
            calendar,
            batch_period,
            run,
            ["territory", "region"],
        )
        table.commit(
            worksheets.where(F.col("expected_day").isin(batch)),
            replacing=[day.isoformat() for day in batch],
        )
    return BackfillResult(table, [day.isoformat() for day in pending_days], skipped)


def _resolve_run(journal: Journal, run: Run) -> Run:
    settings = journal.settle(
        {"lookback_days": run.lookback_days, "time": run.time.time().isoformat()}
    )
    if settings["lookback_days"] != run.lookback_days:
        raise InputError(
            f"the history has a lookback of {settings['lookback_days']} days; use another output folder"
        )
    effective_time = datetime.combine(run.today, time.fromisoformat(settings["time"]))
    if effective_time != run.time:
        logger.warning(
            "the history was begun with runs at %s, and goes on with that time",
            settings["time"],
        )
    return Run(effective_time, run.lookback_days, run.history_start)


def past_worksheets(
    tables: Tables, run: Run, period: Period | None = None
) -> DataFrame:
    """Recompute the worksheets for a period without writing them. Defaults to the run's full history."""
    inputs = tables.open("stops", "invoices", "surveys", "route_calendar")
    return replay_worksheets(*inputs, period or run.history, run)
