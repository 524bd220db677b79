"""Ingest incoming files and invoices into tables exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import day_of
from routebook.functions.quantities import exact_sum, nan_to_null
from routebook.sinks.set_aside import (
    open_quarantine,
    open_unnumbered,
    get_unnumbered_invoices,
)
from routebook.sinks.tables import StoredTable
from routebook.sources.csv_records import parse_and_validate_records
from routebook.sources.files import get_valid_records, get_validation_errors
from routebook.sources.layouts import INVOICES
from routebook.sources.tables import Tables
from routebook.streaming.feed import Feed
from routebook.workspace import materialize, resolve_output_dir

RECORDS_SCHEMA = (
    "branch string, record_no bigint, customer_id bigint, invoice_ts timestamp_ntz, total_cases double, "
    "invoice_no string, invoice_day date"
)
TOTALS_SCHEMA = "branch string, invoice_day date, invoices bigint, customers bigint, cases double, year int"
LANDED_SCHEMA = (
    "invoice_no bigint, customer_id bigint, invoice_ts timestamp_ntz, total_cases double, "
    "invoice_day date, seq bigint"
)


def stream_file_intake(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming branch invoice export exactly once and maintain daily totals per branch."""
    return file_intake_feed(
        Tables(spark, data_dir).stream("csv_files"),
        resolve_output_dir(spark, output_dir),
    ).catch_up()


def file_intake_feed(csv_files: DataFrame, output_dir: str) -> Feed:
    """Build a feed that stores invoice records, validation errors and daily totals from a stream of files.

    Each path arrives once and its file contains all of that branch's invoices, so a batch's totals are final.
    """
    spark = csv_files.sparkSession
    folder = f"{output_dir}/file_intake"
    records_table = StoredTable(
        spark, f"{folder}/invoices", RECORDS_SCHEMA, "invoice_day"
    )
    totals_table = StoredTable(spark, f"{folder}/daily_totals", TOTALS_SCHEMA, "year")
    quarantine_table = open_quarantine(spark, folder)

    def process_batch(files_df: DataFrame, label: str) -> None:
        validated_df = materialize(parse_and_validate_records(files_df, INVOICES))
        invoices = get_valid_records(validated_df).withColumn(
            "invoice_day", day_of("invoice_ts")
        )
        daily_totals = invoices.groupBy("branch", "invoice_day").agg(
            F.count("*").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
            exact_sum("total_cases").alias("cases"),
        )
        records_table.commit(invoices, label=label)
        quarantine_table.commit(get_validation_errors(validated_df), label=label)
        totals_table.commit(
            daily_totals.withColumn("year", F.year("invoice_day")), label=label
        )

    return Feed(
        folder,
        csv_files,
        process_batch,
        lambda: totals_table.read().drop("year"),
        [records_table, quarantine_table, totals_table],
    )


def stream_invoice_dedup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stream invoices into a date-partitioned table, dropping exact duplicates but keeping corrections."""
    return invoice_dedup_feed(
        Tables(spark, data_dir).stream("invoices"),
        resolve_output_dir(spark, output_dir),
    ).catch_up()


def invoice_dedup_feed(invoices: DataFrame, output_dir: str) -> Feed:
    """Build a feed that stores distinct invoice versions and routes unnumbered invoices to a separate table.

    Duplicates share a date, so they map to the same partition regardless of arrival time. The landing table
    therefore serves as the deduplication state, and each batch is compared only with stored rows that
    match its invoice numbers and dates.
    """
    spark = invoices.sparkSession
    folder = f"{output_dir}/invoice_dedup"
    landing_table = StoredTable(
        spark, f"{folder}/invoices", LANDED_SCHEMA, "invoice_day"
    )
    unnumbered_table = open_unnumbered(spark, folder)
    dedup_keys = ["invoice_no", "customer_id", "invoice_ts", "total_cases"]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        unnumbered_table.commit(get_unnumbered_invoices(batch_df), label=label)
        numbered_df = batch_df.where(F.col("invoice_no").isNotNull()).withColumn(
            "invoice_day", day_of("invoice_ts")
        )
        deduped_df = numbered_df.groupBy(*dedup_keys, "invoice_day").agg(
            F.min("seq").alias("seq")
        )
        landing_table.commit(
            (
                landing_table.unseen(materialize(deduped_df), dedup_keys)
                if landing_table.depth
                else deduped_df
            ),
            label=label,
        )

    return Feed(
        folder,
        invoices.withColumn("total_cases", nan_to_null()),
        process_batch,
        landing_table.read,
        [landing_table, unnumbered_table],
    )
