"""Territory and customer service metrics across the worksheet history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.functions.dates import CYCLE_DAYS, cycle_start, week_start
from routebook.functions.outcomes import OUTCOME_KINDS, count_outcomes_by_kind
from routebook.operators.keyed import lookup
from routebook.operators.sales import filter_sales
from routebook.operators.schedule import with_region
from routebook.operators.visits import customer_window
from routebook.plans.history.backfill import past_worksheets
from routebook.run import DEFAULT_RUN, Period, Run
from routebook.sources.tables import Tables
from routebook.workspace import materialize

_MAX_MISSES = 3


def territory_weekly_service(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each territory's weekly outcome counts, rolling four-week miss rate and rank within its region.

    Rank 1 has the week's highest ``missed_share``, and ties share a rank.
    """
    tables = Tables(spark, data_dir)
    rolling_window = (
        Window.partitionBy("territory")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    weekly_stats = (
        past_worksheets(tables, run)
        .groupBy("territory", week_start("expected_day").alias("week_start"))
        .agg(*count_outcomes_by_kind())
        .withColumn("missed_share", F.col("missed") / F.col("due"))
        .withColumn(
            "missed_share_4w",
            F.sum("missed").over(rolling_window) / F.sum("due").over(rolling_window),
        )
    )
    weekly_stats = materialize(with_region(weekly_stats, tables.territories))

    # Rank each region's distinct miss rates to keep window partitions small regardless of territory count.
    rank_keys = ["region", "week_start", "missed_share"]
    preceding_window = (
        Window.partitionBy("region", "week_start")
        .orderBy(F.desc("missed_share"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    region_rank = F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1
    ranks = (
        weekly_stats.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, region_rank.alias("region_rank"))
    )
    return lookup(weekly_stats, ranks, rank_keys).select(
        "territory",
        "week_start",
        "region",
        "due",
        *OUTCOME_KINDS,
        "missed_share",
        "missed_share_4w",
        "region_rank",
    )


def customer_service_card(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN, latest: int = 4
) -> DataFrame:
    """Return each customer's historical outcome counts and most recent outcome kinds, listed oldest first."""
    window = customer_window("expected_day")
    recent_kinds = F.concat_ws(
        ",", *(F.lag("kind", offset).over(window) for offset in reversed(range(latest)))
    )
    return (
        past_worksheets(Tables(spark, data_dir), run)
        .where(F.col("customer_id").isNotNull())
        .withColumn("trail", recent_kinds)
        .groupBy("customer_id")
        .agg(
            F.max_by("territory", "expected_day").alias("territory"),
            *count_outcomes_by_kind(),
            F.max(F.when(F.col("kind") == "missed", F.col("expected_day"))).alias(
                "last_missed_day"
            ),
            F.max_by("trail", "expected_day").alias("latest_kinds"),
        )
    )


def retention_after_misses(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute next-cycle customer retention by cycle and number of missed visits.

    A cycle's cohort is the customers who were due and bought in it. Only cycles followed by a
    complete cycle are included. ``misses`` is capped at 3, meaning three or more.
    """
    tables = Tables(spark, data_dir)
    buyers = (
        run.closed_cycles.rows_of(filter_sales(tables.invoices), "invoice_ts")
        .groupBy("customer_id")
        .agg(
            F.collect_set(cycle_start("invoice_ts", run.history_start)).alias(
                "buying_cycles"
            )
        )
    )
    is_retained = F.array_contains(
        "buying_cycles", F.date_add("cycle_start", CYCLE_DAYS)
    )
    return (
        past_worksheets(tables, run, Period(run.history_start, run.cycle(-2).last))
        .groupBy(
            "customer_id",
            cycle_start("expected_day", run.history_start).alias("cycle_start"),
        )
        .agg(
            F.least(F.count_if(F.col("kind") == "missed"), F.lit(_MAX_MISSES))
            .cast("int")
            .alias("misses")
        )
        .join(buyers, "customer_id")
        .where(F.array_contains("buying_cycles", F.col("cycle_start")))
        .groupBy("cycle_start", "misses")
        .agg(F.count("*").alias("customers"), F.count_if(is_retained).alias("retained"))
        .withColumn("retained_share", F.col("retained") / F.col("customers"))
    )
