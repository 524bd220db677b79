"""Replay the daily worksheet for a range of historical dates in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routebook.functions.columns import alias_columns
from routebook.functions.dates import (
    DAYS_UNTIL_WORKDAY,
    day_of,
    days,
    is_midnight,
    is_workday,
    previous_workday,
    next_run_time,
)
from routebook.functions.outcomes import classify_outcome
from routebook.functions.slots import SLOT_COLUMNS
from routebook.operators.evidence import (
    union_events,
    aggregate_evidence,
    evidence_struct,
    since,
    verdict_columns,
)
from routebook.operators.keyed import union_tables
from routebook.operators.schedule import deduplicate_slot_stops
from routebook.operators.visits import (
    repartition_by_customer,
    customer_window,
    get_visit_days,
)
from routebook.run import Period, Run


def replay_worksheets(
    stops: DataFrame,
    invoices: DataFrame,
    surveys: DataFrame,
    calendar: DataFrame,
    period: Period,
    run: Run,
    stop_columns: Sequence[str] = ("territory",),
) -> DataFrame:
    """Rebuild the worksheet for each workday in ``period``, as of the next workday's run.

    ``run`` supplies the time of day and the lookback. Unlike the daily job, a replayed run excludes
    invoices dated after its run time. Each row has ``customer_id``, the ``stop_columns``, the verdict
    columns and the outcome's ``kind``. Days without a valid calendar row produce no rows.

    The cost does not grow with the lookback. Each invoice is aggregated once, under the first run it is
    visible to, and a running maximum per customer forward-fills the last sale to later runs.
    Stops are expanded into visits only after the shuffle, and the result stays partitioned by customer.
    """
    expected_day = F.col("expected_day")
    cutoff = next_run_time("visit_day", run.time.time()) - days(run.lookback_days)
    slot_stops = deduplicate_slot_stops(stops).select(
        "customer_id", *SLOT_COLUMNS, *stop_columns
    )
    timeline = (
        repartition_by_customer(
            union_tables(
                slot_stops, _aggregate_daily_evidence(invoices, surveys, period, run)
            )
        )
        .join(
            get_visit_days(calendar, period).withColumn("cutoff", cutoff),
            list(SLOT_COLUMNS),
            "left",
        )
        .withColumn("expected_day", F.coalesce("visit_day", expected_day))
    )

    # Each customer has at most two rows per day: the evidence row sorts first, then the visit row.
    window = Window.partitionBy("customer_id").orderBy(
        expected_day, F.asc_nulls_first("cutoff")
    )
    day_evidence = F.when(
        F.lag(expected_day).over(window) == expected_day, F.lag("evidence").over(window)
    )
    last_sale = F.max("evidence.last_sale").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "evidence",
            evidence_struct(
                day_evidence["day_cases"], last_sale, day_evidence["survey"]
            ),
        )
        .where(F.col("cutoff").isNotNull())
        .withColumn("evidence", since(F.col("cutoff"), expected_day))
        .select(
            "customer_id",
            *stop_columns,
            *alias_columns(verdict_columns(expected_day, run.lookback_days)),
        )
        .withColumn("kind", classify_outcome(F.col("outcome"), run.lookback_days))
    )


def transitions(history: DataFrame) -> DataFrame:
    """Return ``from_kind`` and ``to_kind`` for each customer's consecutive visits, excluding null customer IDs."""
    next_kind = F.lead("kind").over(customer_window("expected_day"))
    return (
        history.where(F.col("customer_id").isNotNull())
        .select(
            "territory", F.col("kind").alias("from_kind"), next_kind.alias("to_kind")
        )
        .where(F.col("to_kind").isNotNull())
    )


def _aggregate_daily_evidence(
    invoices: DataFrame, surveys: DataFrame, period: Period, run: Run
) -> DataFrame:
    """Aggregate evidence per customer and expected day, assigning each event to the first run it is visible to."""
    invoice_period = Period(
        period.first - timedelta(days=run.lookback_days),
        period.last + timedelta(days=max(DAYS_UNTIL_WORKDAY)),
    )
    workday_surveys = period.rows_of(surveys, "survey_ts").where(
        is_midnight("survey_ts") & is_workday("survey_ts")
    )
    return (
        union_events(invoice_period.rows_of(invoices, "invoice_ts"), workday_surveys)
        .withColumn(
            "expected_day", F.coalesce(day_of("survey_ts"), _first_visible_day(run))
        )
        .groupBy("customer_id", "expected_day")
        .agg(aggregate_evidence(F.col("expected_day")))
    )


def _first_visible_day(run: Run) -> Column:
    """Return the earliest expected day whose run includes the invoice.

    This is the invoice date, unless the invoice falls on a weekend or between midnight (exclusive) and
    that morning's run. In those cases it is already visible to the run for the previous workday.
    """
    prior_workday = previous_workday("invoice_ts")
    is_before_run = F.col("invoice_ts") <= next_run_time(prior_workday, run.time.time())
    use_invoice_date = is_workday("invoice_ts") & (
        is_midnight("invoice_ts") | ~is_before_run
    )
    return F.when(use_invoice_date, day_of("invoice_ts")).otherwise(prior_workday)
