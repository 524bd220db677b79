"""Match each no-sale survey to the customer's next order with a positive quantity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import days, week_start
from routebook.functions.quantities import nan_to_null
from routebook.functions.text import known_text
from routebook.operators.asof import earliest_after
from routebook.operators.keyed import union_tables
from routebook.operators.skew import KeyFilter
from routebook.run import DEFAULT_RUN, Run
from routebook.sinks.tables import StoredTable
from routebook.sources.tables import Tables
from routebook.streaming.feed import Feed
from routebook.workspace import resolve_output_dir

_ORDER_STRUCT = "struct<ts timestamp_ntz, seq bigint, cases double>"
ORDERS_SCHEMA = (
    "customer_id bigint, ts timestamp_ntz, seq bigint, cases double, week date"
)
SURVEYS_SCHEMA = f"seq bigint, customer_id bigint, ts timestamp_ntz, reason string, recovery {_ORDER_STRUCT}, week date"


def stream_survey_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Match each no-sale survey to the customer's next order to identify which lost sales were recovered.

    The order must occur within ``run.lookback_days`` days after the survey.
    """
    tables = Tables(spark, data_dir)
    invoices = tables.stream("invoices")
    surveys = tables.stream("surveys")
    return survey_recovery_feed(
        invoices, surveys, run.lookback_days, resolve_output_dir(spark, output_dir)
    ).catch_up()


def survey_recovery_feed(
    invoices: DataFrame, surveys: DataFrame, window_days: int, output_dir: str
) -> Feed:
    """Build a feed that stores each survey with its earliest subsequent order, regardless of which arrives first.

    Both tables are partitioned by week. New surveys are joined to stored orders in the window after them,
    and new orders to stored surveys in the window before them. Both lookups are limited to the batch's
    customers. A survey that matches an earlier order is appended again, and its earliest match is kept on read.
    """
    spark = invoices.sparkSession
    folder = f"{output_dir}/survey_recovery/{window_days}d"
    orders_table = StoredTable(spark, f"{folder}/orders", ORDERS_SCHEMA, "week")
    surveys_table = StoredTable(spark, f"{folder}/surveys", SURVEYS_SCHEMA, "week")
    event_ts = F.col("ts")
    window_interval = days(window_days)

    def join_next_order(surveys_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        order_events = orders_df.select("customer_id", "ts", "seq", "cases")
        return earliest_after(surveys_df, order_events, ["customer_id"], window_days)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_orders = batch_df.where(F.col("cases").isNotNull())
        new_surveys = batch_df.where(F.col("cases").isNull())
        orders_table.commit(new_orders, label=label)
        order_partitions = orders_table.touched_by(
            new_surveys.select(_explode_weeks(event_ts, event_ts + window_interval))
        )
        survey_partitions = surveys_table.touched_by(
            new_orders.select(_explode_weeks(event_ts - window_interval, event_ts))
        )
        customer_filter = KeyFilter(batch_df, "customer_id")
        candidate_matches = join_next_order(
            _keep_earliest_recovery(
                customer_filter.narrow(surveys_table.read(survey_partitions))
            ),
            new_orders,
        )
        updated_surveys = candidate_matches.where(
            ~F.least("recovery", "event").eqNullSafe(F.col("recovery"))
        )
        survey_upserts = union_tables(
            join_next_order(
                new_surveys, customer_filter.narrow(orders_table.read(order_partitions))
            ),
            updated_surveys,
        )
        surveys_table.accumulate(
            survey_upserts.withColumn("recovery", F.col("event")),
            _keep_earliest_recovery,
            label,
        )

    def read_result() -> DataFrame:
        return (
            _keep_earliest_recovery(surveys_table.read())
            if surveys_table.depth > 1
            else surveys_table.read()
        ).select(
            "seq",
            "customer_id",
            event_ts.alias("survey_ts"),
            "reason",
            F.col("recovery.ts").alias("recovered_ts"),
            F.col("recovery.cases").alias("recovered_cases"),
        )

    events = union_tables(
        invoices.where(nan_to_null() > 0).select(
            "seq",
            "customer_id",
            F.col("invoice_ts").alias("ts"),
            F.col("total_cases").alias("cases"),
        ),
        surveys.select(
            "seq",
            "customer_id",
            F.col("survey_ts").alias("ts"),
            known_text("reason").alias("reason"),
        ),
    )
    stream = events.dropna(subset=["customer_id", "ts"]).withColumn(
        "week", week_start("ts")
    )
    return Feed(
        folder, stream, process_batch, read_result, [orders_table, surveys_table]
    )


def _keep_earliest_recovery(surveys: DataFrame) -> DataFrame:
    return surveys.groupBy("seq", "customer_id", "ts", "reason", "week").agg(
        F.min("recovery").alias("recovery")
    )


def _explode_weeks(start_ts: Column, end_ts: Column) -> Column:
    """Return a ``week`` column that explodes to one row per week from ``start_ts`` to ``end_ts``, inclusive."""
    return F.explode(
        F.sequence(week_start(start_ts), week_start(end_ts), days(7))
    ).alias("week")
