"""Exact daily volumes per customer and per region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.functions.dates import CYCLE_DAYS, cycle_start, day_of, is_midnight
from routebook.functions.quantities import exact_sum, positive_sale, two_decimals
from routebook.operators.schedule import customer_regions, with_customer
from routebook.operators.series import fill_missing_days
from routebook.run import DEFAULT_RUN, Run
from routebook.sources.tables import Tables


def daily_net_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the worksheet's net cases and sale flag per customer and day, plus totals for excluded invoices.

    The worksheet sums only invoices with a midnight timestamp. The rest are counted in ``timed_invoices``.
    """
    at_midnight = is_midnight("invoice_ts")
    cases = F.col("total_cases")
    return (
        Tables(spark, data_dir)
        .invoices.where(
            F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull()
        )
        .groupBy("customer_id", day_of("invoice_ts").alias("sale_day"))
        .agg(
            F.count_if(at_midnight).alias("invoices"),
            exact_sum(F.when(at_midnight, cases)).alias("plain_cases"),
            F.count_if(~at_midnight).alias("timed_invoices"),
            exact_sum(F.when(~at_midnight, cases)).alias("timed_cases"),
        )
        .withColumn(
            "net_cases", F.when(F.col("invoices") > 0, two_decimals("plain_cases"))
        )
        .withColumn("positive_sale", positive_sale("net_cases"))
        .select(
            "customer_id",
            "sale_day",
            "invoices",
            "net_cases",
            "positive_sale",
            "timed_invoices",
            "timed_cases",
        )
    )


def region_daily_volume(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute daily cases sold and returned per region, with cycle-to-date and prior-cycle net cases.

    Invoices without a scheduled customer or a known territory are grouped under a null region.
    """
    tables = Tables(spark, data_dir)
    invoices = run.history.rows_of(tables.invoices, "invoice_ts")
    cases = F.col("total_cases")
    daily_totals = (
        with_customer(invoices, customer_regions(tables.stops, tables.territories))
        .groupBy("region", day_of("invoice_ts").alias("sale_day"))
        .agg(
            F.count("*").alias("invoices"),
            exact_sum(F.when(cases > 0, cases)).alias("sold_cases"),
            exact_sum(F.when(cases < 0, -cases)).alias("returned_cases"),
            exact_sum(cases).alias("net_cases"),
        )
    )
    region_window = Window.partitionBy("region").orderBy("sale_day")
    cycle_window = Window.partitionBy(
        "region", cycle_start("sale_day", run.history_start)
    ).orderBy("sale_day")
    return (
        fill_missing_days(daily_totals, "region", "sale_day", run.history)
        .fillna(0)
        .withColumn("cycle_net_cases", exact_sum("net_cases", over=cycle_window))
        .withColumn(
            "prior_net_cases", F.lag("net_cases", CYCLE_DAYS).over(region_window)
        )
    )
