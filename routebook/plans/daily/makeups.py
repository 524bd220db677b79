"""Schedule makeup visits for missed customers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.functions.dates import is_workday
from routebook.functions.outcomes import MISSED
from routebook.functions.slots import SLOT_COLUMNS
from routebook.operators.calendar import get_route_days
from routebook.operators.keyed import lookup
from routebook.operators.ranking import max_group_size, number_in_groups
from routebook.operators.schedule import deduplicate_slot_stops
from routebook.plans.daily.worksheet import build_worksheet_with_evidence
from routebook.run import DEFAULT_RUN, Period, Run
from routebook.sources.tables import Tables


def makeup_visit_plan(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Assign missed customers to spare capacity on their territory's routes in the coming week.

    A territory's daily capacity is its peak daily visit count over the four weeks from the expected day.
    Openings are assigned in date order by ``priority``, starting with the latest ``next_due_day``.
    ``makeup_day`` is null if no capacity remains, or if the next regular visit is on or before the opening.
    """
    tables = Tables(spark, data_dir)
    horizon = Period(run.expected_day, run.expected_day + timedelta(weeks=4, days=-1))
    visits = deduplicate_slot_stops(tables.stops).join(
        F.broadcast(get_route_days(tables.calendar, horizon)), list(SLOT_COLUMNS)
    )
    upcoming_visits = visits.where(F.col("day") > run.expected_day)
    next_due = upcoming_visits.groupBy("customer_id").agg(
        F.min("day").alias("next_due_day")
    )

    missed = (
        build_worksheet_with_evidence(tables, run)
        .where((F.col("outcome") == MISSED) & F.col("customer_id").isNotNull())
        .select("customer_id", "territory", "region")
        .join(next_due, "customer_id", "left")
    )
    priority_order = [F.desc_nulls_first("next_due_day"), "customer_id"]
    max_stops = max_group_size(tables.stops, ["territory"])
    ranked = number_in_groups(
        missed, ["territory"], priority_order, "priority", max_stops
    )

    first_open_day = F.array_min(
        F.filter("places", lambda opening: opening.through >= F.col("priority"))["day"]
    )
    is_before_next_visit = F.col("next_due_day").isNull() | (
        first_open_day < F.col("next_due_day")
    )
    with_openings = lookup(ranked, _get_open_slots(visits, run), ["territory"])
    return with_openings.withColumn(
        "makeup_day", F.when(is_before_next_visit, first_open_day)
    ).drop("places")


def _get_open_slots(visits: DataFrame, run: Run) -> DataFrame:
    """Return each territory's route workdays in the coming week, with cumulative spare capacity in ``through``."""
    territory_window = Window.partitionBy("territory")
    return (
        visits.where(F.col("territory").isNotNull())
        .groupBy("territory", "day")
        .count()
        .withColumn("free", F.max("count").over(territory_window) - F.col("count"))
        .where(
            is_workday("day")
            & F.col("day").between(run.today, run.today + timedelta(days=6))
        )
        .withColumn("through", F.sum("free").over(territory_window.orderBy("day")))
        .groupBy("territory")
        .agg(F.collect_list(F.struct("day", "through")).alias("places"))
    )
