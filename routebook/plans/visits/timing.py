"""Reports on late-arriving invoices, make-up sales and off-schedule sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import (
    day_of,
    is_midnight,
    day_start,
    next_run_time,
    timestamp_literal,
)
from routebook.functions.quantities import exact_sum, is_sale
from routebook.operators.sales import filter_sales
from routebook.operators.visits import (
    VISIT_KEY,
    collect_evidence_days,
    filter_to_planned_visits,
    aggregate_per_customer,
    collect_planned_days,
    build_planned_visits,
    get_visit_evidence,
)
from routebook.run import DEFAULT_RUN, Period, Run
from routebook.sources.tables import Tables


def late_invoice_restatements(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find visits that appeared unserved when their worksheet ran only because their invoices arrived late.

    An invoice with a null ``received_ts`` counts as on time. ``hours_late`` is in whole hours.
    """
    tables = Tables(spark, data_dir)
    late_days = (
        get_visit_evidence(tables.invoices, "invoice_ts", run.history)
        .groupBy(*VISIT_KEY)
        .agg(
            F.when(
                F.every(F.col("received_ts").isNotNull()), F.min("received_ts")
            ).alias("first_received_ts"),
            exact_sum("total_cases").alias("cases"),
        )
        .withColumn("run_ts", next_run_time("visit_day", run.time.time()))
        .where(F.col("first_received_ts") > F.col("run_ts"))
    )
    hours_late = (
        (F.col("first_received_ts") - F.col("run_ts"))
        .cast("interval hour")
        .cast("bigint")
    )
    return (
        filter_to_planned_visits(late_days, tables.stops, tables.calendar, run.history)
        .withColumn("hours_late", hours_late)
        .select(
            "visit_day",
            "customer_id",
            "territory",
            "run_ts",
            "first_received_ts",
            "hours_late",
            "cases",
        )
    )


def makeup_delay(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute the days from each unserved visit to the next sale, and whether that sale preceded the next visit.

    A sale later on the day of the visit counts, with a delay of 0 days.
    """
    stops, invoices, calendar = Tables(spark, data_dir).open(
        "stops", "invoices", "route_calendar"
    )
    period_to_date = Period(run.history_start, run.today)
    invoices = period_to_date.rows_of(invoices, "invoice_ts").where(
        F.col("invoice_ts") <= timestamp_literal(run.time)
    )
    visit_day = F.col("visit_day")
    day_sets = period_to_date.day_sets
    invoice_days = (
        get_visit_evidence(invoices, "invoice_ts", period_to_date)
        .groupBy("customer_id")
        .agg(
            day_sets.collect(visit_day).alias("served"),
            day_sets.collect(F.when(is_sale(), visit_day)).alias("sold"),
        )
    )
    timed_sales = aggregate_per_customer(
        filter_sales(invoices)
        .where(~is_midnight("invoice_ts"))
        .groupBy("customer_id", day_of("invoice_ts"))
        .agg(F.min("invoice_ts").alias("first_sale_ts")),
        F.collect_list("first_sale_ts").alias("timed_sales"),
    )

    next_timed_sale = F.array_min(
        F.filter("timed_sales", lambda sale_ts: sale_ts > day_start(visit_day))
    )
    sale_day = day_of("next_sale_ts")
    is_before_next_visit = F.col("next_visit_day").isNull() | (
        sale_day < F.col("next_visit_day")
    )
    return (
        build_planned_visits(
            stops,
            calendar,
            run.history,
            invoice_days,
            timed_sales,
            collect_planned_days(stops, calendar, run.history),
        )
        .where(~day_sets.has("served", visit_day))
        .withColumn(
            "next_sale_ts",
            F.least(day_start(day_sets.next_after("sold", visit_day)), next_timed_sale),
        )
        .withColumn(
            "next_visit_day", run.history.day_sets.next_after("planned", visit_day)
        )
        .select(
            "visit_day",
            "customer_id",
            "territory",
            "next_sale_ts",
            F.datediff(sale_day, visit_day).alias("wait_days"),
            "next_visit_day",
            (sale_day.isNotNull() & is_before_next_visit).alias("made_up"),
        )
    )


def off_schedule_sales(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find each customer's unscheduled sale days and match each to the planned visit it most likely replaced.

    The match is the nearest visit within ``run.lookback_days`` in either direction; ties go to the earlier visit.
    ``offset_days`` is negative if the sale precedes the visit.
    """
    stops, invoices, calendar = Tables(spark, data_dir).open(
        "stops", "invoices", "route_calendar"
    )
    day_sets = run.history.day_sets
    offsets = [
        sign * distance
        for distance in range(1, run.lookback_days + 1)
        for sign in (1, -1)
    ]
    nearest_offset = F.coalesce(
        *(
            F.when(day_sets.has("planned", F.date_sub("sale_day", days)), days)
            for days in offsets
        )
    )
    nearest_day = F.date_sub("sale_day", "offset_days")
    return (
        run.history.rows_of(filter_sales(invoices), "invoice_ts")
        .groupBy("customer_id", day_of("invoice_ts").alias("sale_day"))
        .agg(F.count("*").alias("invoices"), exact_sum("total_cases").alias("cases"))
        .join(collect_planned_days(stops, calendar, run.history), "customer_id", "left")
        .where(~day_sets.has("planned", "sale_day"))
        .join(
            collect_evidence_days(invoices, "invoice_ts", run.history, "served"),
            "customer_id",
            "left",
        )
        .withColumn("offset_days", nearest_offset)
        .select(
            "customer_id",
            "sale_day",
            "invoices",
            "cases",
            nearest_day.alias("nearest_visit_day"),
            "offset_days",
            F.when(nearest_day.isNotNull(), day_sets.has("served", nearest_day)).alias(
                "nearest_served"
            ),
        )
    )
