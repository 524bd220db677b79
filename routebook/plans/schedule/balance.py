"""Measure and rebalance the workload across each territory's cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.slots import PHASES, SLOT_COLUMNS, WORKDAYS
from routebook.operators.keyed import lookup
from routebook.operators.levelling import plan_weekly_moves
from routebook.operators.ranking import with_running_totals
from routebook.operators.sales import customer_volumes
from routebook.operators.schedule import workday_calls, workday_stops
from routebook.operators.skew import find_hot_keys, salted_lookup
from routebook.run import DEFAULT_RUN, Run
from routebook.sources.tables import Tables


def route_load(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute each territory's call count and planned cases for all 20 workday slots of the cycle.

    A customer's volume in the previous cycle is split evenly across its calls. ``load_index`` is a
    slot's call count relative to the territory's mean.
    """
    tables = Tables(spark, data_dir)
    calls = workday_calls(tables.stops)
    cases_per_call = (
        calls.groupBy("customer_id")
        .count()
        .join(
            customer_volumes(tables.invoices, run.cycle(-1)).where(F.col("cases") > 0),
            "customer_id",
        )
        .select("customer_id", (F.col("cases") / F.col("count")).alias("share"))
    )
    load_metrics = F.struct(F.count("*").alias("calls"), F.sum("share").alias("cases"))
    territory_loads = (
        salted_lookup(
            calls,
            cases_per_call,
            "customer_id",
            find_hot_keys(tables.stops, "customer_id"),
            ["territory", *SLOT_COLUMNS],
        )
        .groupBy("territory", *SLOT_COLUMNS)
        .agg(load_metrics.alias("load"))
        .groupBy("territory")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(F.struct(*SLOT_COLUMNS), "load"))
            ).alias("loads"),
            F.sum("load.calls").alias("all_calls"),
        )
    )

    slot_load = F.try_element_at("loads", F.struct(*SLOT_COLUMNS))
    slot_calls = F.coalesce(slot_load["calls"], F.lit(0))
    return (
        territory_loads.withColumn("phase", F.explode(F.lit(list(PHASES))))
        .withColumn("day_of_week", F.explode(F.lit(list(WORKDAYS))))
        .select(
            "territory",
            *SLOT_COLUMNS,
            slot_calls.alias("calls"),
            F.coalesce(slot_load["cases"], F.lit(0.0)).alias("planned_cases"),
            (slot_calls * len(PHASES) * len(WORKDAYS) / F.col("all_calls")).alias(
                "load_index"
            ),
        )
    )


def route_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance call counts across each territory's week with the fewest weekday reassignments.

    After rebalancing, the five days of a territory and phase differ by at most one call, and no customer
    has two calls on the same day. ``week_moves`` is the number of calls reassigned in that week.

    Customers with the same set of call weekdays are interchangeable. Each week is therefore planned
    from the customer counts of at most 31 weekday sets, regardless of how many customers it has. Moves
    are then assigned to customers by row number within each set.
    """
    week_keys = ["territory", "phase"]
    customer_day_masks = (
        workday_stops(Tables(spark, data_dir).stops)
        .groupBy(*week_keys, "customer_id")
        .agg(F.bit_or(F.expr("shiftleft(1, day_of_week)")).alias("days"))
    )
    ranked_customers = with_running_totals(
        customer_day_masks, [*week_keys, "days"], ["customer_id"], number=F.lit(1)
    )
    weekly_plans = (
        ranked_customers.groupBy(*week_keys, "days")
        .agg(F.count("*").alias("customers"))
        .groupBy(*week_keys)
        .agg(F.collect_list(F.struct("days", "customers")).alias("day_sets"))
        .select(
            *week_keys, plan_weekly_moves(F.col("day_sets"), WORKDAYS).alias("moves")
        )
        .withColumn(
            "week_moves",
            F.aggregate(
                "moves", F.lit(0).cast("bigint"), lambda acc, move: acc + move["size"]
            ),
        )
    )

    def applies_to_call(move):
        in_range = (F.col("number") > move["skip"]) & (
            F.col("number") <= move["skip"] + move["size"]
        )
        return (
            (move["days"] == F.col("days"))
            & (move["source"] == F.col("day_of_week"))
            & in_range
        )

    new_day = F.coalesce(
        F.get(F.filter("moves", applies_to_call), 0)["target"], "day_of_week"
    )
    return (
        lookup(ranked_customers, weekly_plans, week_keys)
        .withColumn("day_of_week", F.explode(F.lit(list(WORKDAYS))))
        .where(F.bit_get("days", "day_of_week") == 1)
        .select(
            *week_keys,
            "day_of_week",
            "customer_id",
            new_day.alias("new_day_of_week"),
            "week_moves",
        )
    )
