"""Detect invoice anomalies: reversed sales, implausible dates and quantity outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.functions.dates import day_of, timestamp_literal
from routebook.functions.quantities import is_order, is_sale
from routebook.operators.asof import latest_at_or_before
from routebook.operators.keyed import lookup
from routebook.operators.ranking import with_running_totals
from routebook.operators.schedule import with_customer
from routebook.run import DEFAULT_RUN, LOOKBACK_DAYS, Run
from routebook.sources.tables import Tables
from routebook.workspace import materialize

# Sentinel values that billing systems commonly use for missing dates.
PLACEHOLDER_DAYS = (
    "1899-12-30",
    "1900-01-01",
    "1970-01-01",
    "2000-01-01",
    "2099-12-31",
    "9999-12-31",
)


def reversed_sales(
    spark: SparkSession, data_dir: str, *, within_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Find sales fully reversed within ``within_days``, which mark a stop as completed with no net sale.

    An as-of join matches each return to the customer's latest sale of exactly the opposite quantity
    at or before the return. One sale may match multiple returns.
    """
    invoices = Tables(spark, data_dir).invoices
    invoices = invoices.where(
        F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull()
    )
    cases = F.col("total_cases")
    ts = F.col("invoice_ts").alias("ts")
    returns = invoices.where(is_order(-cases)).select(
        "seq", "customer_id", (-cases).alias("cases"), ts
    )
    orders = invoices.where(is_order(cases)).select(
        "seq", "customer_id", cases.alias("cases"), ts
    )
    return (
        latest_at_or_before(returns, orders, ["customer_id", "cases"], within_days)
        .where(F.col("event").isNotNull())
        .select(
            F.col("seq").alias("return_seq"),
            "customer_id",
            F.col("ts").alias("return_ts"),
            F.col("event.seq").alias("sale_seq"),
            F.col("event.ts").alias("sale_ts"),
            "cases",
            (day_of("ts") == day_of(F.col("event.ts"))).alias("same_day"),
        )
    )


def misdated_invoices(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    max_days_ahead: int = 14,
    max_days_late: int = 60,
    placeholders: Sequence[str] = PLACEHOLDER_DAYS,
) -> DataFrame:
    """Find invoices whose date is implausible given their arrival date, and suggest a correction.

    ``cause`` is ``placeholder`` for a sentinel date, ``wrong_year`` if the same day in another year is within
    tolerance of the arrival date, and otherwise ``unexplained``. The arrival date is suggested unless the
    cause is ``wrong_year``. ``hides_misses`` flags a sale dated after the run: the lookback has no
    upper bound, so the customer cannot be reported as missed until that date.
    """
    day = day_of("invoice_ts")
    arrival = day_of("received_ts")

    def is_plausible(date: Column) -> Column:
        return F.datediff(arrival, date).between(-max_days_ahead, max_days_late)

    candidate_days = (
        F.add_months(day, (F.year(arrival) - F.year(day) + offset) * 12)
        for offset in (0, -1, 1)
    )
    is_placeholder = day.cast("string").isin(list(placeholders))
    corrected_day = F.when(
        ~is_placeholder,
        F.coalesce(*(F.when(is_plausible(date), date) for date in candidate_days)),
    )
    cause = (
        F.when(is_placeholder, "placeholder")
        .when(corrected_day.isNotNull(), "wrong_year")
        .otherwise("unexplained")
    )
    hides_misses = (
        F.col("customer_id").isNotNull()
        & is_sale()
        & (F.col("invoice_ts") > timestamp_literal(run.time))
    )
    return (
        Tables(spark, data_dir)
        .invoices.where(~is_plausible(day))
        .select(
            "seq",
            "customer_id",
            "invoice_no",
            "invoice_ts",
            "received_ts",
            cause.alias("cause"),
            F.coalesce(corrected_day, arrival).alias("suggested_day"),
            hides_misses.alias("hides_misses"),
        )
    )


def quantity_outliers(
    spark: SparkSession, data_dir: str, *, min_orders: int = 8, factor: float = 20
) -> DataFrame:
    """Find likely data entry errors: orders above ``factor`` times the customer's median quantity.

    ``usual_cases`` is the exact lower median of the customer's orders, computed without a single-task
    sort. A log2 histogram locates the median bucket and prunes the many customers whose largest order
    is too small to be an outlier. Only the remaining customers' quantities in that bucket are ranked.
    """
    cases = F.col("total_cases")
    orders = (
        Tables(spark, data_dir)
        .invoices.where(F.col("customer_id").isNotNull() & is_order())
        .select(
            "seq",
            "customer_id",
            "invoice_ts",
            "total_cases",
            F.floor(F.log2(cases)).alias("band"),
        )
    )
    candidate_customers = _find_median_buckets(orders).where(
        (F.col("orders") >= min_orders)
        & (F.col("largest") / F.col("band_floor") > factor)
    )
    in_median_bucket = F.col("band") == F.col("median_band")
    is_candidate = cases / F.col("band_floor") > factor
    filtered = materialize(
        with_customer(orders, candidate_customers, "inner").where(
            in_median_bucket | is_candidate
        )
    )

    quantity_counts = (
        filtered.where(in_median_bucket)
        .groupBy("customer_id", "place_in_band", "total_cases")
        .count()
    )
    medians = (
        with_running_totals(
            quantity_counts, ["customer_id"], ["total_cases"], through=F.col("count")
        )
        .where(
            F.col("place_in_band").between(
                F.col("through") - F.col("count") + 1, F.col("through")
            )
        )
        .select("customer_id", cases.alias("usual_cases"))
    )
    return (
        lookup(filtered.where(is_candidate), medians, ["customer_id"], "inner")
        .withColumn("ratio", cases / F.col("usual_cases"))
        .where(F.col("ratio") > factor)
        .select(
            "seq",
            "customer_id",
            "invoice_ts",
            "total_cases",
            "orders",
            "usual_cases",
            "ratio",
        )
    )


def _find_median_buckets(orders: DataFrame) -> DataFrame:
    """Return each customer's median bucket, the bucket's minimum quantity, and the median's rank within it."""
    running_window = Window.partitionBy("customer_id").orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_count = F.sum("count").over(running_window) - F.col("count")
    return (
        orders.groupBy("customer_id", "band")
        .agg(
            F.count("*").alias("count"),
            F.min("total_cases").alias("low"),
            F.max("total_cases").alias("high"),
        )
        .select(
            "customer_id",
            "count",
            F.col("band").alias("median_band"),
            F.col("low").alias("band_floor"),
            F.sum("count").over(full_window).alias("orders"),
            F.max("high").over(full_window).alias("largest"),
            (
                F.shiftright(F.sum("count").over(full_window) + 1, 1) - preceding_count
            ).alias("place_in_band"),
        )
        .where(F.col("place_in_band").between(1, F.col("count")))
        .drop("count")
    )
