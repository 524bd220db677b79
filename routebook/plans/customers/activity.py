"""Customer activity reports: last sale, dormancy and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import day_of, timestamp_literal
from routebook.functions.quantities import nan_to_null
from routebook.functions.text import known_text
from routebook.operators.keyed import union_tables
from routebook.operators.sales import filter_sales
from routebook.operators.schedule import home_stops
from routebook.operators.visits import collect_planned_days
from routebook.run import DEFAULT_RUN, Run
from routebook.sources.tables import Tables


def customer_last_sale(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each scheduled customer's latest sale across the full history, not just the lookback window.

    ``last_sale_cases`` is the quantity on that single invoice, not the daily total.
    """
    tables = Tables(spark, data_dir)
    last_sales = (
        filter_sales(tables.invoices)
        .where(F.col("invoice_ts") <= timestamp_literal(run.time))
        .groupBy("customer_id")
        .agg(
            F.max(F.struct("invoice_ts", "seq", nan_to_null().alias("cases"))).alias(
                "sale"
            )
        )
    )
    return (
        home_stops(tables.stops)
        .join(last_sales, "customer_id", "left")
        .select(
            "customer_id",
            F.col("sale.invoice_ts").alias("last_sale_ts"),
            F.col("sale.cases").alias("last_sale_cases"),
        )
        .withColumn("days_since", F.datediff(F.lit(run.today), day_of("last_sale_ts")))
    )


def dormant_customers(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return scheduled customers with no sales since the start of the last complete cycle.

    ``visits_since`` counts the planned visits after the last sale, and ``last_reason`` is the most
    recent reason given on a survey.
    """
    stops, invoices, surveys, calendar = Tables(spark, data_dir).open(
        "stops", "invoices", "surveys", "route_calendar"
    )
    run_ts = timestamp_literal(run.time)
    last_sales = (
        filter_sales(invoices)
        .where(F.col("invoice_ts") <= run_ts)
        .groupBy("customer_id")
        .agg(day_of(F.max("invoice_ts")).alias("last_sale_day"))
    )
    last_reasons = (
        surveys.where((F.col("survey_ts") <= run_ts) & known_text("reason").isNotNull())
        .groupBy("customer_id")
        .agg(F.max_by("reason", F.struct("survey_ts", "seq")).alias("last_reason"))
    )

    last_sale_day = F.col("last_sale_day")
    inactive_since = F.coalesce(last_sale_day, F.date_sub(F.lit(run.history_start), 1))
    return (
        home_stops(stops)
        .select("customer_id", "territory")
        .join(last_sales, "customer_id", "left")
        .where(last_sale_day.isNull() | (last_sale_day < F.lit(run.cycle(-1).first)))
        .join(collect_planned_days(stops, calendar, run.history), "customer_id", "left")
        .withColumn(
            "visits_since", run.history.day_sets.count_after("planned", inactive_since)
        )
        .drop("planned")
        .join(last_reasons, "customer_id", "left")
    )


def customer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer IDs that are not both scheduled and billed, with their stop, invoice and survey row counts.

    ``status`` is ``never_billed``, ``unscheduled_buyer`` or ``survey_only``.
    """
    tables = Tables(spark, data_dir)
    customer_records = union_tables(
        tables.stops.select("customer_id", F.lit(1).alias("stop")),
        tables.invoices.select(
            "customer_id", F.lit(1).alias("invoice"), F.col("invoice_ts").alias("ts")
        ),
        tables.surveys.select(
            "customer_id", F.lit(1).alias("survey"), F.col("survey_ts").alias("ts")
        ),
    )
    is_scheduled = F.col("stop_rows") > 0
    is_billed = F.col("invoice_rows") > 0
    status = (
        F.when(is_scheduled, "never_billed")
        .when(is_billed, "unscheduled_buyer")
        .otherwise("survey_only")
    )
    return (
        customer_records.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            *(
                F.count(source).alias(f"{source}_rows")
                for source in ("stop", "invoice", "survey")
            ),
            F.max("ts").alias("last_seen_ts"),
        )
        .where(~(is_scheduled & is_billed))
        .select(
            "customer_id",
            status.alias("status"),
            "stop_rows",
            "invoice_rows",
            "survey_rows",
            "last_seen_ts",
        )
    )
