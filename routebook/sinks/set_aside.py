"""Quarantine tables for input that jobs cannot process, so nothing is silently dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import month_start
from routebook.schemas import SCHEMAS
from routebook.sinks.tables import StoredTable

QUARANTINE_SCHEMA = "file_path string, record_no bigint, problem string, column_name string, raw_value string"
UNNUMBERED_SCHEMA = f"{SCHEMAS['invoices']}, received_month date"


def open_quarantine(spark: SparkSession, output_dir: str) -> StoredTable:
    """Open the ``output_dir/quarantine`` table of invalid files and records; ``record_no`` 0 means a whole file."""
    return StoredTable(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA, "problem")


def open_unnumbered(spark: SparkSession, output_dir: str) -> StoredTable:
    """Open the ``output_dir/unnumbered_invoices`` table, partitioned by month received."""
    return StoredTable(
        spark, f"{output_dir}/unnumbered_invoices", UNNUMBERED_SCHEMA, "received_month"
    )


def get_unnumbered_invoices(invoices: DataFrame) -> DataFrame:
    """Return invoices with a null ``invoice_no``, adding the ``received_month`` partition column.

    They cannot be deduplicated because a resent invoice is indistinguishable from a second sale.
    """
    return invoices.where(F.col("invoice_no").isNull()).withColumn(
        "received_month", month_start("received_ts")
    )
