"""Detect no-sale surveys that conflict with invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import day_of
from routebook.functions.quantities import exact_sum
from routebook.functions.text import known_text
from routebook.sources.tables import Tables


def survey_sale_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a customer has both a no-sale reason and a positive net invoiced quantity.

    Surveys and invoices are joined on customer and date, ignoring the time of day. ``reason`` comes from
    the day's first survey that has one.
    """
    tables = Tables(spark, data_dir)
    daily_surveys = _group_by_customer_and_day(
        tables.surveys.where(known_text("reason").isNotNull()), "survey_ts"
    ).agg(F.min_by("reason", "seq").alias("reason"), F.count("*").alias("surveys"))
    daily_invoices = _group_by_customer_and_day(tables.invoices, "invoice_ts").agg(
        F.count("*").alias("invoices"), exact_sum("total_cases").alias("net_cases")
    )
    return daily_surveys.join(
        daily_invoices.where(F.col("net_cases") > 0), ["customer_id", "conflict_day"]
    )


def _group_by_customer_and_day(df: DataFrame, timestamp_col: str) -> GroupedData:
    valid_rows = df.where(
        F.col("customer_id").isNotNull() & F.col(timestamp_col).isNotNull()
    )
    return valid_rows.groupBy(
        "customer_id", day_of(timestamp_col).alias("conflict_day")
    )
