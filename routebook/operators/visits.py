"""Expand the cyclic schedule into dated visits and match them to invoices and surveys.

Visits outnumber the rows of any input, so they are not shuffled for a join. Customer facts are first
aggregated to one row per customer, with a size bounded by the calendar, and joined to the stops.
The stops are then expanded by a broadcast join with the calendar. The resulting visits are
partitioned by customer, so per-customer window functions need no further shuffle either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from routebook.functions.dates import day_of, is_midnight, is_workday
from routebook.functions.quantities import exact_sum
from routebook.functions.slots import SLOT_COLUMNS
from routebook.operators.calendar import get_route_days
from routebook.operators.schedule import deduplicate_slot_stops
from routebook.run import Period
from routebook.session import get_shuffle_partitions

VISIT_KEY = ["customer_id", "visit_day"]


def customer_window(date_col: str = "visit_day") -> WindowSpec:
    """Return a window partitioned by customer and ordered by date.

    Use it only on tables with one row per customer and day, where partition size is bounded by the
    calendar regardless of the customer's invoice count.
    """
    return Window.partitionBy("customer_id").orderBy(date_col)


def repartition_by_customer(df: DataFrame) -> DataFrame:
    """Repartition by customer before expanding rows already aggregated per customer and day or slot.

    The partition count is explicit because AQE would otherwise coalesce partitions by their pre-expansion size.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), "customer_id")


def get_visit_days(calendar: DataFrame, period: Period) -> DataFrame:
    """Return the period's workdays and slots with a broadcast hint, since there is at most one row per date."""
    workdays = get_route_days(calendar, period).where(is_workday("day"))
    return F.broadcast(workdays.withColumnRenamed("day", "visit_day"))


def build_planned_visits(
    stops: DataFrame, calendar: DataFrame, period: Period, *customer_facts: DataFrame
) -> DataFrame:
    """Build one row per workday and scheduled customer, with the columns of its first stop in that slot.

    Null customer IDs are excluded. Each DataFrame in ``customer_facts`` is left joined and must have
    at most one row per customer.
    """
    slot_stops = repartition_by_customer(
        deduplicate_slot_stops(stops.where(F.col("customer_id").isNotNull()))
    )
    for facts in customer_facts:
        slot_stops = slot_stops.join(facts, "customer_id", "left")
    return slot_stops.join(get_visit_days(calendar, period), list(SLOT_COLUMNS))


def build_visit_outcomes(
    stops: DataFrame,
    invoices: DataFrame,
    surveys: DataFrame,
    calendar: DataFrame,
    period: Period,
    with_cases: bool,
) -> DataFrame:
    """Build planned visits with flags for a matching invoice (``served``) and survey (``surveyed``).

    ``with_cases`` adds the ``cases`` billed, null for an unserved visit, at the cost of one more shuffle.
    Spark prunes the surveys from the query plan if ``surveyed`` is unused.
    """
    day_sets = period.day_sets
    if with_cases:
        daily_cases = (
            get_visit_evidence(invoices, "invoice_ts", period)
            .groupBy(*VISIT_KEY)
            .agg(exact_sum("total_cases").alias("sum"))
        )
        invoice_facts = aggregate_per_customer(
            daily_cases,
            F.map_from_entries(F.collect_list(F.struct("visit_day", "sum"))).alias(
                "cases"
            ),
        )
        cases = F.try_element_at("cases", "visit_day")
        outcome_cols = {"served": cases.isNotNull(), "cases": cases}
    else:
        invoice_facts = collect_evidence_days(invoices, "invoice_ts", period, "served")
        outcome_cols = {"served": day_sets.has("served", "visit_day")}
    visits = build_planned_visits(
        stops,
        calendar,
        period,
        invoice_facts,
        collect_evidence_days(surveys, "survey_ts", period, "surveyed"),
    )
    return visits.withColumns(
        {**outcome_cols, "surveyed": day_sets.has("surveyed", "visit_day")}
    )


def filter_to_planned_visits(
    df: DataFrame, stops: DataFrame, calendar: DataFrame, period: Period
) -> DataFrame:
    """Keep rows that match a planned visit on customer and ``visit_day``, and add the matching stop's columns."""
    with_slots = df.join(get_visit_days(calendar, period), "visit_day")
    return with_slots.join(
        deduplicate_slot_stops(stops), ["customer_id", *SLOT_COLUMNS]
    )


def get_visit_evidence(df: DataFrame, timestamp_col: str, period: Period) -> DataFrame:
    """Return the period's invoices or surveys that can match a visit, adding ``visit_day``.

    Only rows with a customer ID and a date-only (midnight) timestamp are eligible.
    """
    is_eligible = F.col("customer_id").isNotNull() & is_midnight(timestamp_col)
    return (
        period.rows_of(df, timestamp_col)
        .where(is_eligible)
        .withColumn("visit_day", day_of(timestamp_col))
    )


def collect_evidence_days(
    df: DataFrame, timestamp_col: str, period: Period, output_col: str
) -> DataFrame:
    """Collect each customer's set of days with an invoice or survey that can match a visit."""
    evidence = get_visit_evidence(df, timestamp_col, period)
    return evidence.groupBy("customer_id").agg(
        period.day_sets.collect("visit_day").alias(output_col)
    )


def collect_planned_days(
    stops: DataFrame, calendar: DataFrame, period: Period
) -> DataFrame:
    """Collect each customer's set of planned visit days as ``planned``."""
    visits = stops.join(get_visit_days(calendar, period), list(SLOT_COLUMNS))
    return visits.groupBy("customer_id").agg(
        period.day_sets.collect("visit_day").alias("planned")
    )


def aggregate_per_customer(daily_df: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate a table with one row per customer and day into one row per customer.

    A customer's days are spread across tasks, so map-side aggregation would add a sort without
    reducing the shuffle.
    """
    return repartition_by_customer(daily_df).groupBy("customer_id").agg(agg_expr)
