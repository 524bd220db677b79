"""Reports on unserved visit patterns and the resulting lost sales volume."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.functions.dates import cycle_start
from routebook.operators.keyed import lookup
from routebook.operators.schedule import with_region
from routebook.operators.visits import customer_window
from routebook.plans.visits.log import build_visit_history
from routebook.run import DEFAULT_RUN, Run
from routebook.sources.tables import Tables


def unserved_streaks(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN, min_visits: int = 3
) -> DataFrame:
    """Find each customer's streaks of at least ``min_visits`` consecutive planned visits without an invoice.

    Only a served visit ends a streak. ``ongoing`` flags streaks that include the customer's latest visit.
    """
    window = customer_window()
    running_served_count = F.count_if("served").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        build_visit_history(Tables(spark, data_dir), run)
        .withColumns(
            {
                "streak": running_served_count,
                "is_last": F.lead("visit_day").over(window).isNull(),
            }
        )
        .where(~F.col("served"))
        .groupBy("customer_id", "streak")
        .agg(
            F.min("visit_day").alias("first_day"),
            F.max("visit_day").alias("last_day"),
            F.count("*").alias("visits"),
            F.count_if("surveyed").alias("surveyed_visits"),
            F.max_by("territory", "visit_day").alias("territory"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .where(F.col("visits") >= min_visits)
        .drop("streak")
    )


def abandoned_routes(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN, min_left: int = 3
) -> DataFrame:
    """Find days on which a route was never started or ended early, ignoring isolated skipped stops.

    A visit counts as worked if it was served or surveyed. ``left_visits`` counts the visits after the
    route's last worked visit in stop order. Using two aggregations instead of a sort lets this scale
    to routes of any size.
    """
    route_keys = ["territory", "visit_day"]
    visits = (
        build_visit_history(Tables(spark, data_dir), run)
        .dropna(subset=["territory", "stop_no"])
        .select(
            *route_keys,
            "stop_no",
            "customer_id",
            (F.col("served") | F.col("surveyed")).alias("worked"),
        )
    )
    stop_order = F.struct("stop_no", "customer_id")
    candidate_routes = (
        visits.groupBy(*route_keys)
        .agg(
            F.count("*").alias("visits"),
            F.count_if("worked").alias("worked_visits"),
            F.max(F.when(F.col("worked"), stop_order)).alias("last_worked"),
        )
        .where(F.col("visits") - F.col("worked_visits") >= min_left)
    )
    kind = F.when(F.col("worked_visits") == 0, "not_started").otherwise("ended_early")
    return (
        lookup(visits.where(~F.col("worked")), candidate_routes, route_keys, "inner")
        .where(F.col("last_worked").isNull() | (stop_order > F.col("last_worked")))
        .groupBy(*route_keys, kind.alias("kind"), "visits", "worked_visits")
        .agg(
            F.count("*").alias("left_visits"),
            F.min(stop_order)["customer_id"].alias("first_left_customer"),
        )
        .where(F.col("left_visits") >= min_left)
    )


def standstill_days(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN, below: float = 0.5
) -> DataFrame:
    """Find days of unusually low activity across a region, such as holidays, when missed visits are expected.

    The daily job has no holiday calendar, so these days are inferred from the data: a day is flagged
    if its share of served or surveyed visits is less than ``below`` times the region's daily median.
    """
    tables = Tables(spark, data_dir)
    route_counts = (
        build_visit_history(tables, run)
        .groupBy("territory", "visit_day")
        .agg(
            F.count("*").alias("visits"),
            F.count_if(F.col("served") | F.col("surveyed")).alias("worked_visits"),
        )
    )
    return (
        with_region(route_counts, tables.territories)
        .groupBy("region", "visit_day")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("worked_visits").alias("worked_visits"),
        )
        .withColumn("worked_share", F.col("worked_visits") / F.col("visits"))
        .withColumn(
            "usual_share", F.median("worked_share").over(Window.partitionBy("region"))
        )
        .where(F.col("worked_share") < F.col("usual_share") * below)
    )


def lost_cases_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    recent_orders: int = 3,
) -> DataFrame:
    """Estimate the case volume lost to unserved visits per territory and cycle.

    Each visit is estimated as the mean of the customer's previous ``recent_orders`` visits with positive
    cases, and has no estimate if there are none. Later catch-up sales are not deducted.
    """
    lag_exprs = [
        F.expr(
            f"lag(order_cases, {offset}) IGNORE NULLS OVER (PARTITION BY customer_id ORDER BY visit_day)"
        )
        for offset in range(1, recent_orders + 1)
    ]
    prior_cases = [F.col("earlier")[index] for index in range(recent_orders)]
    estimate = F.try_divide(
        reduce(add, (F.coalesce(cases, F.lit(0.0)) for cases in prior_cases)),
        reduce(add, (cases.isNotNull().cast("int") for cases in prior_cases)),
    )
    return (
        build_visit_history(Tables(spark, data_dir), run, with_cases=True)
        .withColumn("order_cases", F.when(F.col("cases") > 0, F.col("cases")))
        .withColumn("earlier", F.array(*lag_exprs))
        .where(~F.col("served"))
        .groupBy(
            "territory",
            cycle_start("visit_day", run.history_start).alias("cycle_start"),
        )
        .agg(
            F.count("*").alias("unserved_visits"),
            F.count(estimate).alias("estimated_visits"),
            F.coalesce(F.sum(estimate), F.lit(0.0)).alias("lost_cases"),
        )
    )
