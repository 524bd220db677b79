"""Build the visit log, the service cube and the survey callback sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.columns import alias_columns
from routebook.operators.keyed import lookup
from routebook.operators.ranking import top_per_group
from routebook.operators.schedule import with_region
from routebook.operators.visits import VISIT_KEY, build_visit_outcomes
from routebook.run import DEFAULT_RUN, Run
from routebook.sinks.tables import overwrite_table
from routebook.sources.tables import Tables
from routebook.workspace import materialize, resolve_output_dir


def build_visit_history(
    tables: Tables, run: Run, with_cases: bool = False
) -> DataFrame:
    """Return the planned visits in the run's history period with their outcomes, without writing them."""
    return build_visit_outcomes(
        *tables.open("stops", "invoices", "surveys", "route_calendar"),
        run.history,
        with_cases,
    )


def open_visits(tables: Tables, run: Run) -> DataFrame:
    """Return past visits with no matching invoice or survey."""
    return build_visit_history(tables, run).where(~F.col("served") & ~F.col("surveyed"))


def visit_log(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Expand the schedule into one row per planned visit, flagging whether it has a matching invoice or survey.

    The log is written to ``output_dir/visit_log``, partitioned by day.
    """
    stops, invoices, surveys, calendar, territories = Tables(spark, data_dir).exports()
    stops_with_region = with_region(stops, territories)
    visits = build_visit_outcomes(
        stops_with_region, invoices, surveys, calendar, run.history, with_cases=True
    ).select(
        "visit_day",
        "customer_id",
        "territory",
        "region",
        "channel",
        "stop_no",
        "served",
        "surveyed",
        "cases",
    )
    return overwrite_table(
        visits, f"{resolve_output_dir(spark, output_dir)}/visit_log", "visit_day"
    )


def service_cube(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute service and survey compliance rates for every combination of region, channel and weekday.

    ``rolled_up`` is the grouping ID: a bitmask of rolled-up dimensions (region = 4, channel = 2, weekday = 1).
    ``survey_compliance`` is the share of unserved visits that have a survey.
    """
    tables = Tables(spark, data_dir)
    count_exprs = {
        "visits": F.count("*"),
        "served": F.count_if("served"),
        "surveyed_unserved": F.count_if(F.col("surveyed") & ~F.col("served")),
    }
    territory_counts = (
        build_visit_history(tables, run)
        .groupBy("territory", "channel", F.dayofweek("visit_day").alias("weekday"))
        .agg(*alias_columns(count_exprs))
    )
    return (
        with_region(territory_counts, tables.territories)
        .cube("region", "channel", "weekday")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
        .select("rolled_up", "region", "channel", "weekday", *count_exprs)
        .withColumn("served_share", F.col("served") / F.col("visits"))
        .withColumn(
            "survey_compliance",
            F.try_divide("surveyed_unserved", F.col("visits") - F.col("served")),
        )
    )


def survey_callback_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    draws: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Sample surveyed but unserved visits, stratified by territory, for a supervisor to confirm by phone.

    Visits are ranked by a seeded hash of the visit key, so the sample is deterministic for a given input
    and ``seed``. ``weight`` is the number of the territory's candidates that each sampled visit represents.
    """
    surveyed_unserved = build_visit_history(Tables(spark, data_dir), run).where(
        F.col("surveyed") & ~F.col("served")
    )
    candidates = materialize(surveyed_unserved.select("territory", *VISIT_KEY))
    sample = top_per_group(
        candidates,
        ["territory"],
        [F.xxhash64(F.lit(seed), *VISIT_KEY), *VISIT_KEY],
        draws,
        "pick",
    )
    candidate_counts = candidates.groupBy("territory").agg(
        F.count("*").alias("candidates")
    )
    weight = F.col("candidates") / F.least("candidates", F.lit(draws))
    return lookup(sample, candidate_counts, ["territory"]).select(
        "territory",
        "pick",
        "customer_id",
        "visit_day",
        "candidates",
        weight.alias("weight"),
    )
