"""Build and export the daily worksheet from typed tables, and extract its supporting records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import timestamp_literal
from routebook.functions.quantities import nan_to_null
from routebook.functions.text import known_text
from routebook.operators.calendar import fetch_slot
from routebook.operators.keyed import union_tables
from routebook.operators.sales import recent_invoices, recent_surveys
from routebook.operators.schedule import stops_in_slot
from routebook.operators.worksheet import assess_stops, build_worksheet
from routebook.run import DEFAULT_RUN, Run
from routebook.sinks.worksheet_csv import export_worksheet
from routebook.sources.tables import Tables
from routebook.workspace import resolve_output_dir


def stop_worksheet(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Classify each customer due on the previous workday as served, served recently, explained or missed.

    See ``build_worksheet`` for the rules; it takes the five inputs as DataFrames. If ``store_dir`` is set,
    invoices and surveys are read from its landing tables, pruning partitions before the cutoff date.
    """
    return _build_daily_worksheet(Tables(spark, data_dir, store_dir), run).drop("seq")


def worksheet_export(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
    store_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the daily worksheet as CSV with business-facing headers, overwriting the previous export.

    Returns the contents of the written files. Set ``single_file`` to write one file in schedule order.
    """
    worksheet = _build_daily_worksheet(Tables(spark, data_dir, store_dir), run)
    return export_worksheet(
        worksheet, resolve_output_dir(spark, output_dir), run.lookback_days, single_file
    )


def lookback_extract(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the invoices and surveys in the lookback window that the daily worksheet is based on."""
    tables = Tables(spark, data_dir)
    invoices = recent_invoices(tables.invoices, run).select(
        F.lit("invoice").alias("source"),
        "seq",
        "customer_id",
        F.col("invoice_ts").alias("event_ts"),
        nan_to_null().alias("total_cases"),
    )
    surveys = recent_surveys(tables.surveys, run).select(
        F.lit("survey").alias("source"),
        "seq",
        "customer_id",
        F.col("survey_ts").alias("event_ts"),
        known_text("reason").alias("reason"),
    )
    at_expected_day = F.col("event_ts") == timestamp_literal(run.expected_day)
    return union_tables(invoices, surveys).withColumn(
        "at_expected_day", at_expected_day
    )


def build_worksheet_with_evidence(
    tables: Tables, run: Run, *stop_columns: str
) -> DataFrame:
    """Build the worksheet for reports, with its ``evidence`` column and only the requested extra stop columns."""
    stops, invoices, surveys, calendar, territories = tables.exports()
    due_stops = stops_in_slot(stops, fetch_slot(calendar, run.expected_day))
    due_stops = due_stops.select("seq", "customer_id", "territory", *stop_columns)
    return assess_stops(due_stops, invoices, surveys, territories, run)


def _build_daily_worksheet(tables: Tables, run: Run) -> DataFrame:
    return build_worksheet(*tables.exports(since=run.cutoff.date()), run)
