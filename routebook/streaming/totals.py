"""Streaming aggregations: sliding-window volumes per region and hourly arrival counts."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.folders import Journal
from routebook.functions.dates import day_of, hour_start, next_run_time
from routebook.functions.quantities import exact_sum
from routebook.operators.keyed import union_tables
from routebook.operators.schedule import customer_regions
from routebook.operators.skew import Dimension
from routebook.run import DEFAULT_RUN, Run
from routebook.sinks.tables import StoredTable
from routebook.sources.tables import Tables
from routebook.streaming.feed import Feed
from routebook.workspace import materialize, resolve_output_dir

WINDOWS_SCHEMA = "region string, window_start date, invoices bigint, return_invoices bigint, net_cases double, year int"
ARRIVALS_SCHEMA = (
    "source string, received_hour timestamp_ntz, arrived bigint, undated bigint, late bigint, ahead bigint, "
    "year int"
)


def stream_region_lookback(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain invoice, return and case totals per region over sliding windows of the lookback length."""
    tables = Tables(spark, data_dir)
    regions = customer_regions(tables.stops, tables.territories)
    base_dir = resolve_output_dir(spark, output_dir)
    return region_lookback_feed(
        tables.stream("invoices"), regions, run.lookback_days, base_dir
    ).catch_up()


def region_lookback_feed(
    invoices: DataFrame, regions: DataFrame, window_days: int, output_dir: str
) -> Feed:
    """Build a feed that aggregates invoices by customer region over sliding windows starting each midnight.

    Each micro-batch is pre-aggregated to daily totals before being exploded into windows, so the cost per
    invoice does not grow with the window length. Late invoices are added to the windows they fall in.
    """
    feed_dir = f"{output_dir}/region_lookback/{window_days}d"
    windows_table = StoredTable(
        invoices.sparkSession, f"{feed_dir}/windows", WINDOWS_SCHEMA, "year"
    )
    customer_dim = Dimension(regions, "customer_id")
    agg_exprs = [
        F.sum("invoices").alias("invoices"),
        F.sum("return_invoices").alias("return_invoices"),
        exact_sum("net_cases").alias("net_cases"),
    ]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        increments_df = (
            customer_dim.add_to(batch_df)
            .groupBy("region", "day")
            .agg(
                F.count("*").alias("invoices"),
                F.count_if(F.col("total_cases") < 0).alias("return_invoices"),
                exact_sum("total_cases").alias("net_cases"),
            )
            .withColumn(
                "window_start",
                F.explode(F.sequence(F.date_sub("day", window_days - 1), "day")),
            )
            .withColumn("year", F.year("window_start"))
        )
        windows_table.merge(
            materialize(increments_df),
            lambda df: df.groupBy("region", "window_start", "year").agg(*agg_exprs),
            label,
        )

    dated_invoices = invoices.where(F.col("invoice_ts").isNotNull())
    stream_df = dated_invoices.select(
        "seq", "customer_id", day_of("invoice_ts").alias("day"), "total_cases"
    )
    return Feed(
        feed_dir,
        stream_df,
        process_batch,
        lambda: windows_table.read().drop("year"),
        [windows_table],
    )


def stream_arrival_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the invoices and surveys per hour that are late for their run, future-dated or undated."""
    tables = Tables(spark, data_dir)
    invoices = tables.stream("invoices")
    surveys = tables.stream("surveys")
    return arrival_monitor_feed(
        invoices, surveys, run.time.time(), resolve_output_dir(spark, output_dir)
    ).catch_up()


def arrival_monitor_feed(
    invoices: DataFrame, surveys: DataFrame, run_time: time, output_dir: str
) -> Feed:
    """Build a feed of hourly counts. A row is ``late`` if received after ``run_time`` on the workday after its date.

    Streaming state is two rows per hour, regardless of volume. The initial ``run_time`` is persisted and
    reused on restart, so all counts in the table use the same lateness cutoff.
    """
    feed_dir = f"{output_dir}/arrival_monitor"
    settings = Journal(invoices.sparkSession, f"{feed_dir}/_settings").settle(
        {"run_time": run_time.isoformat()}
    )
    run_time = time.fromisoformat(settings["run_time"])
    hourly_table = StoredTable(
        invoices.sparkSession, f"{feed_dir}/hours", ARRIVALS_SCHEMA, "year"
    )
    arrivals = union_tables(
        invoices.select(
            F.lit("invoice").alias("source"),
            day_of("invoice_ts").alias("day"),
            "received_ts",
        ),
        surveys.select(
            F.lit("survey").alias("source"),
            day_of("survey_ts").alias("day"),
            "received_ts",
        ),
    )
    hourly_counts = arrivals.groupBy(
        "source", hour_start("received_ts").alias("received_hour")
    ).agg(
        F.count("*").alias("arrived"),
        F.count_if(F.col("day").isNull()).alias("undated"),
        F.count_if(F.col("received_ts") > next_run_time("day", run_time)).alias("late"),
        F.count_if(F.col("day") > day_of("received_ts")).alias("ahead"),
    )

    def process_batch(updates_df: DataFrame, label: str) -> None:
        updates_df = materialize(updates_df).withColumn(
            "year", F.year(day_of("received_hour"))
        )
        hourly_table.upsert(updates_df, ["source", "received_hour"], label)

    return Feed(
        feed_dir,
        hourly_counts,
        process_batch,
        lambda: hourly_table.read().drop("year"),
        [hourly_table],
        state_partitions=4,
    )
