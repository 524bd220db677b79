"""Incrementally update the daily worksheet from the invoice and survey streams."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import timestamp_literal
from routebook.operators.calendar import fetch_slot
from routebook.operators.evidence import (
    aggregate_evidence,
    merge_evidence,
    get_run_events,
    since,
    verdict_columns,
)
from routebook.operators.keyed import first_per_key
from routebook.operators.schedule import stops_in_slot, with_region
from routebook.operators.worksheet import check_inputs
from routebook.run import DEFAULT_RUN, Run
from routebook.sinks.tables import StoredTable, hash_bucket
from routebook.sources.tables import Tables
from routebook.streaming.feed import Feed
from routebook.workspace import resolve_output_dir

# Populated only in each due customer's initial row; null in appended evidence rows.
_STOP_COLUMNS = ("territory", "region", "due")


def stream_worksheet(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the daily worksheet incrementally as invoices and surveys arrive."""
    tables = Tables(spark, data_dir)
    invoices = tables.stream("invoices")
    surveys = tables.stream("surveys")
    stops, calendar, territories = tables.open("stops", "route_calendar", "territories")
    base_dir = resolve_output_dir(spark, output_dir)
    return worksheet_feed(
        stops, invoices, surveys, calendar, territories, run, base_dir
    ).catch_up()


def worksheet_feed(
    stops: DataFrame,
    invoices: DataFrame,
    surveys: DataFrame,
    calendar: DataFrame,
    territories: DataFrame,
    run: Run,
    output_dir: str,
) -> Feed:
    """Build a feed that updates the worksheet from both streams, with every due customer initially marked missed.

    Each micro-batch uses the same aggregation as the daily job and appends one evidence row per customer.
    Merging these rows is order-independent, and happens on read and during periodic compaction.

    Each run date and lookback has one directory, which stores the evidence for a run at any time on that
    date. A restart therefore resumes where the previous run stopped while applying its own cutoff.

    Raises:
        InputError: A required column is missing, or the calendar has no slot for the expected day.
    """
    check_inputs(stops, invoices, surveys, calendar, territories)
    due_stops = stops_in_slot(stops, fetch_slot(calendar, run.expected_day))
    expected_day = F.lit(run.expected_day)
    events = get_run_events(
        invoices, surveys, replace(run, time=datetime.combine(run.today, time()))
    )

    def aggregate_by_customer(df: DataFrame) -> DataFrame:
        evidence_df = df.groupBy("customer_id").agg(aggregate_evidence(expected_day))
        return evidence_df.withColumn("bucket", hash_bucket("customer_id"))

    initial_df = (
        with_region(
            first_per_key(due_stops, ["customer_id"]).select(
                "customer_id", "territory"
            ),
            territories,
        )
        .withColumns({"due": F.lit(True), "bucket": hash_bucket("customer_id")})
        .withColumn(
            "evidence",
            F.lit(None).cast(aggregate_by_customer(events).schema["evidence"].dataType),
        )
    )
    feed_dir = f"{output_dir}/live_worksheet/{run.today}-{run.lookback_days}d"
    worksheet_table = StoredTable(
        stops.sparkSession, f"{feed_dir}/worksheet", initial_df.schema, "bucket"
    )
    worksheet_table.commit(initial_df, label="due customers")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        worksheet_table.accumulate(
            aggregate_by_customer(batch_df).withColumns(
                dict.fromkeys(_STOP_COLUMNS, F.lit(None))
            ),
            _merge_customer_evidence,
            label,
        )

    def read_result() -> DataFrame:
        merged_df = _merge_customer_evidence(worksheet_table.read()).withColumn(
            "evidence", since(timestamp_literal(run.cutoff), expected_day)
        )
        verdicts_df = merged_df.withColumns(
            verdict_columns(expected_day, run.lookback_days)
        )
        return verdicts_df.drop(
            "due", "evidence", "expected_day", "invoice_on_expected_day", "bucket"
        )

    return Feed(feed_dir, events, process_batch, read_result, [worksheet_table])


def _merge_customer_evidence(df: DataFrame) -> DataFrame:
    """Merge all evidence into one row per due customer."""
    stop_aggs = (F.max(name).alias(name) for name in _STOP_COLUMNS)
    return (
        df.groupBy("customer_id", "bucket")
        .agg(*stop_aggs, merge_evidence())
        .where("due")
    )
