"""Customer purchasing patterns: frequency, preferred weekday and volume."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import CYCLE_DAYS
from routebook.functions.quantities import nan_to_null
from routebook.functions.slots import is_valid_slot
from routebook.operators.ranking import compute_global_running_totals
from routebook.operators.sales import customer_volumes, sale_days
from routebook.operators.schedule import deduplicate_slot_stops
from routebook.run import DEFAULT_RUN, Run
from routebook.sources.tables import Tables
from routebook.workspace import materialize

# A customer qualifies for a class if higher-ranked customers account for less than this percentage of all cases.
_CLASS_A_PERCENT = 80
_CLASS_B_PERCENT = 95


def buying_cadence(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare the median and longest gaps between each customer's sale days with the scheduled gap."""
    tables = Tables(spark, data_dir)
    gap_count = F.size("days") - 1
    gaps = F.zip_with(
        F.slice("days", 2, gap_count), F.slice("days", 1, gap_count), F.datediff
    )
    middle_gaps = [
        F.col("gaps")[F.shiftright(gap_count - offset, 1)] for offset in (0, 1)
    ]
    slot_counts = (
        deduplicate_slot_stops(tables.stops)
        .groupBy("customer_id")
        .agg(F.count("*").cast("int").alias("slots"))
    )
    return (
        sale_days(tables.invoices, run.history)
        .where(gap_count > 0)
        .withColumn("gaps", F.sort_array(gaps))
        .select(
            "customer_id",
            F.size("days").cast("bigint").alias("sale_days"),
            ((middle_gaps[0] + middle_gaps[1]) / 2).alias("median_gap"),
            F.array_max("gaps").alias("longest_gap"),
        )
        .join(slot_counts, "customer_id", "left")
        .withColumns(
            {
                "planned_slots": F.coalesce("slots", F.lit(0)),
                "planned_gap": CYCLE_DAYS / F.col("slots"),
            }
        )
        .drop("slots")
    )


def better_visit_day(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    min_sale_days: int = 6,
) -> DataFrame:
    """Recommend a new visit day for customers who are scheduled on a single weekday but mostly buy on another."""
    tables = Tables(spark, data_dir)
    single_weekday_customers = (
        tables.stops.where(is_valid_slot())
        .groupBy("customer_id")
        .agg(
            F.min("day_of_week").alias("planned_weekday"),
            F.max("day_of_week").alias("last_weekday"),
        )
        .where(F.col("planned_weekday") == F.col("last_weekday"))
    )
    # A weekday that accounts for more than half of the sale days must be the middle element of the sorted array.
    weekdays = F.sort_array(F.transform("days", F.dayofweek))
    candidate_day_count = F.size("weekdays") - F.size(
        F.array_remove("weekdays", F.col("better_weekday"))
    )
    return (
        sale_days(tables.invoices, run.history)
        .where(F.size("days") >= min_sale_days)
        .withColumn("weekdays", weekdays)
        .withColumn(
            "better_weekday", F.col("weekdays")[F.shiftright(F.size("days"), 1)]
        )
        .withColumns(
            {
                "sale_days": F.size("days").cast("bigint"),
                "better_share": candidate_day_count / F.size("days"),
            }
        )
        .join(single_weekday_customers, "customer_id")
        .where(
            (F.col("better_share") > 0.5)
            & (F.col("better_weekday") != F.col("planned_weekday"))
        )
        .select(
            "customer_id",
            "planned_weekday",
            "better_weekday",
            "sale_days",
            "better_share",
        )
    )


def customer_volume_classes(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Rank customers by net cases in the closed cycles and assign an ABC classification.

    Class A covers the first 80% of the volume and class B the next 15%. The running total is a decimal
    so that customers exactly on a boundary are classified correctly. Customers with infinite volume
    split the entire total equally. Those with both infinite sales and infinite returns are excluded.
    """
    volumes = customer_volumes(Tables(spark, data_dir).invoices, run.closed_cycles)
    volumes = materialize(volumes.where(nan_to_null("cases") > 0))
    decimal_volume = _rescale_volumes(
        F.col("cases"), volumes.agg(F.max("cases")).first()[0] or 1
    ).cast("decimal(24, 6)")
    ranked, totals = compute_global_running_totals(
        volumes, [F.desc("cases"), "customer_id"], rank=F.lit(1), running=decimal_volume
    )

    def is_preceding_share_below(percent: int) -> Column:
        return (F.col("running") - decimal_volume) * 100 < totals["running"] * percent

    volume_class = (
        F.when(is_preceding_share_below(_CLASS_A_PERCENT), "A")
        .when(is_preceding_share_below(_CLASS_B_PERCENT), "B")
        .otherwise("C")
    )
    return ranked.select(
        "customer_id",
        "cases",
        F.col("rank").alias("volume_rank"),
        (F.col("running").cast("double") / float(totals["running"])).alias(
            "running_share"
        ),
        volume_class.alias("volume_class"),
    )


def _rescale_volumes(cases: Column, max_cases: float) -> Column:
    """Rescale volumes so that ``max_cases`` has at most 18 integer digits. Scaling does not affect shares."""
    if math.isinf(max_cases):
        return (cases == max_cases).cast("int")
    return cases / 10.0 ** max(math.ceil(math.log10(max_cases)) - 17, 0)
