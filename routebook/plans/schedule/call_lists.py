"""Derive each date's slot and call lists from the calendar and the schedule."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.folders import encode_folder_name
from routebook.functions.dates import DAYS_SINCE_WORKDAY, previous_workday
from routebook.functions.slots import SLOT_COLUMNS
from routebook.operators.calendar import (
    get_day_statuses,
    get_route_days,
    build_date_spine,
)
from routebook.operators.ranking import max_group_size, number_in_groups
from routebook.operators.schedule import deduplicate_slot_stops, with_region
from routebook.run import DEFAULT_RUN, Period, Run
from routebook.sinks.tables import overwrite_table
from routebook.sources.tables import Tables
from routebook.workspace import resolve_output_dir


def run_day_slots(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the previous workday and its slot for each run date, or the reason the daily job would fail.

    Covers full calendar years, from the year the history starts through the year of the run.
    """
    run_days = Period(date(run.history_start.year, 1, 1), date(run.today.year, 12, 31))
    expected_days = Period(
        run_days.first - timedelta(days=max(DAYS_SINCE_WORKDAY)), run_days.last
    )
    statuses = get_day_statuses(Tables(spark, data_dir).calendar, expected_days)
    return (
        build_date_spine(spark, run_days)
        .select(
            F.col("day").alias("run_day"), previous_workday("day").alias("expected_day")
        )
        .join(statuses.withColumnRenamed("day", "expected_day"), "expected_day")
        .select(
            "run_day", "expected_day", "calendar_rows", "day_of_week", "phase", "status"
        )
    )


def due_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the current cycle's call lists: the customers due each day, with their region and call order.

    The lists are written to ``output_dir/call_lists``, partitioned by day and region. ``call_order``
    ranks the calls within each territory and day by ``stop_no``, nulls last.
    """
    tables = Tables(spark, data_dir)
    calls = deduplicate_slot_stops(tables.stops).select(
        *SLOT_COLUMNS,
        "territory",
        "stop_no",
        "seq",
        "customer_id",
        "customer_name",
        "stop_rows",
    )
    route_keys = ["territory", *SLOT_COLUMNS]
    stop_order = [F.asc_nulls_last("stop_no"), "seq"]
    ranked_calls = number_in_groups(
        calls,
        route_keys,
        stop_order,
        "call_order",
        max_group_size(tables.stops, route_keys),
    )
    call_lists = (
        with_region(ranked_calls, tables.territories)
        .join(
            F.broadcast(get_route_days(tables.calendar, run.cycle())),
            list(SLOT_COLUMNS),
        )
        .withColumnRenamed("day", "due_day")
        .select(
            "due_day",
            "customer_id",
            "territory",
            "region",
            "customer_name",
            "stop_rows",
            "call_order",
        )
        .withColumn("region_key", encode_folder_name("region"))
    )
    output_path = f"{resolve_output_dir(spark, output_dir)}/call_lists"
    return overwrite_table(call_lists, output_path, "due_day", "region_key").drop(
        "region_key"
    )
