"""Track live visit progress for each route."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import week_start
from routebook.functions.slots import SLOT_COLUMNS
from routebook.operators.keyed import union_tables
from routebook.operators.schedule import deduplicate_slot_stops
from routebook.operators.skew import KeyFilter
from routebook.operators.visits import VISIT_KEY, get_visit_evidence, get_visit_days
from routebook.run import DEFAULT_RUN, Period, Run
from routebook.sinks.tables import StoredTable
from routebook.sources.tables import Tables
from routebook.streaming.feed import Feed
from routebook.workspace import materialize, resolve_output_dir

PROGRESS_SCHEMA = (
    "territory string, visit_day date, visits bigint, served bigint, surveyed_only bigint, "
    "open_visits bigint, week date"
)
STEPS_SCHEMA = "customer_id bigint, visit_day date, territory string, from_stage int, stage int, week date"

# Visit stages, keyed by the name of their count column. A visit can only advance to a higher stage.
_STAGES = {"open_visits": 0, "surveyed_only": 1, "served": 2}
_PLANNED_LABEL_PREFIX = "visits planned through "


def stream_route_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain live counts of served, surveyed-only and open planned visits per route and day."""
    tables = Tables(spark, data_dir)
    invoices = tables.stream("invoices")
    surveys = tables.stream("surveys")
    folder = resolve_output_dir(spark, output_dir)
    return route_progress_feed(
        tables.stops, invoices, surveys, tables.calendar, run.history, folder
    ).catch_up()


def route_progress_feed(
    stops: DataFrame,
    invoices: DataFrame,
    surveys: DataFrame,
    calendar: DataFrame,
    period: Period,
    output_dir: str,
) -> Feed:
    """Build a feed that maintains visit counts per route, with all visits in ``period`` initially open.

    Each batch appends its stage transitions to a log, then appends the resulting count deltas to the
    progress table. Duplicate rows and rows that match no visit produce no transition.

    Transitions are also logged for calendar days after the period, so a restart with a later end date can
    reuse the tables. The schedule and calendar dates must not change for the lifetime of those tables.
    """
    spark = stops.sparkSession
    folder = f"{output_dir}/route_progress/from-{period.first}"
    open_ended_period = Period(period.first, date.max - timedelta(days=1))
    progress_table = StoredTable(spark, f"{folder}/progress", PROGRESS_SCHEMA, "week")
    transitions_table = StoredTable(spark, f"{folder}/steps", STEPS_SCHEMA, "week")
    group_keys = ["territory", "visit_day", "week"]
    visit_days = get_visit_days(calendar, open_ended_period)
    valid_stops = stops.where(F.col("customer_id").isNotNull())
    schedule = materialize(
        deduplicate_slot_stops(valid_stops).select(
            "customer_id", *SLOT_COLUMNS, "territory"
        )
    )

    initial_counts = (
        schedule.groupBy("territory", *SLOT_COLUMNS)
        .agg(F.count("*").alias("visits"), F.count("*").alias("open_visits"))
        .join(visit_days, list(SLOT_COLUMNS))
        .withColumns(
            {
                "served": F.lit(0),
                "surveyed_only": F.lit(0),
                "week": week_start("visit_day"),
            }
        )
    )
    planned_through = max(
        (
            label.removeprefix(_PLANNED_LABEL_PREFIX)
            for label in progress_table.labels
            if label.startswith(_PLANNED_LABEL_PREFIX)
        ),
        default="",
    )
    if planned_through < period.last.isoformat():
        is_new = (F.col("visit_day").cast("string") > planned_through) & (
            F.col("visit_day") <= period.last
        )
        progress_table.commit(
            initial_counts.where(is_new), label=f"{_PLANNED_LABEL_PREFIX}{period.last}"
        )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in ("visits", *_STAGES))
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        customer_filter = KeyFilter(batch_df, "customer_id")
        prior_transitions = customer_filter.narrow(
            transitions_table.read(transitions_table.touched_by(batch_df))
        )
        current_stages = prior_transitions.groupBy(*VISIT_KEY).agg(
            F.max("stage").alias("from_stage")
        )
        candidate_transitions = (
            batch_df.groupBy(*VISIT_KEY)
            .agg(F.max("stage").alias("stage"), F.max("week").alias("week"))
            .join(current_stages, VISIT_KEY, "left")
            .fillna({"from_stage": _STAGES["open_visits"]})
            .where(F.col("stage") > F.col("from_stage"))
        )
        new_transitions = candidate_transitions.join(visit_days, "visit_day").join(
            customer_filter.narrow(schedule), ["customer_id", *SLOT_COLUMNS]
        )
        transitions_table.commit(new_transitions, label=label)
        delta_exprs = [
            (
                F.count_if(F.col("stage") == stage)
                - F.count_if(F.col("from_stage") == stage)
            ).alias(name)
            for name, stage in _STAGES.items()
        ]
        count_deltas = (
            transitions_table.read(label=label)
            .groupBy(*group_keys)
            .agg(F.lit(0).alias("visits"), *delta_exprs)
        )
        progress_table.accumulate(count_deltas, sum_counts, label)

    def read_result() -> DataFrame:
        counts = progress_table.read().where(F.col("visit_day") <= period.last)
        return sum_counts(counts).select(*counts.columns).drop("week")

    visit_events = union_tables(
        get_visit_evidence(invoices, "invoice_ts", open_ended_period).select(
            *VISIT_KEY, F.lit(_STAGES["served"]).alias("stage")
        ),
        get_visit_evidence(surveys, "survey_ts", open_ended_period).select(
            *VISIT_KEY, F.lit(_STAGES["surveyed_only"]).alias("stage")
        ),
    )
    return Feed(
        folder,
        visit_events.withColumn("week", week_start("visit_day")),
        process_batch,
        read_result,
        [transitions_table, progress_table],
    )
