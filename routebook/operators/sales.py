"""Invoice and survey filters and aggregations shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.functions.dates import day_of, timestamp_literal
from routebook.functions.quantities import exact_sum, is_sale
from routebook.run import Period, Run
from routebook.schemas import DAY_COLUMNS


def recent_invoices(invoices: DataFrame, run: Run) -> DataFrame:
    """Return the invoices in the run's lookback window.

    The cutoff includes a time of day, so date-only values on the cutoff date are excluded. There is no
    upper bound: invoices at exactly midnight on the run date are excluded, but later ones are kept.
    """
    return _filter_from_cutoff(invoices, "invoice_ts", run).where(
        F.col("invoice_ts") != timestamp_literal(run.today)
    )


def recent_surveys(surveys: DataFrame, run: Run) -> DataFrame:
    """Return the surveys in the run's lookback window, including those on the run date."""
    return _filter_from_cutoff(surveys, "survey_ts", run)


def _filter_from_cutoff(df: DataFrame, timestamp_col: str, run: Run) -> DataFrame:
    """Keep rows at or after the run's cutoff, with partition pruning for date-partitioned tables."""
    if DAY_COLUMNS[timestamp_col] in df.columns:
        df = df.where(F.col(DAY_COLUMNS[timestamp_col]) >= F.lit(run.cutoff.date()))
    return df.where(F.col(timestamp_col) >= timestamp_literal(run.cutoff))


def filter_received_by(df: DataFrame, run: Run) -> DataFrame:
    """Keep invoices or surveys received by the run's start time; a null ``received_ts`` counts as on time."""
    return df.where(
        F.col("received_ts").isNull()
        | (F.col("received_ts") <= timestamp_literal(run.time))
    )


def split_by_arrival(df: DataFrame, run: Run) -> Iterator[DataFrame]:
    """Yield the rows received before, during and after the run's last complete cycle.

    Rows with a null ``received_ts`` go in the first batch.
    """
    received_ts = F.col("received_ts")
    for cutoff in (run.cycle(-1).first, run.cycle().first):
        yield df.where(received_ts.isNull() | (received_ts < timestamp_literal(cutoff)))
        df = df.where(received_ts >= timestamp_literal(cutoff))
    yield df


def filter_sales(invoices: DataFrame) -> DataFrame:
    """Keep invoices with a customer ID, a timestamp and a non-zero quantity."""
    return invoices.where(
        F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull() & is_sale()
    )


def sale_days(invoices: DataFrame, period: Period) -> DataFrame:
    """Collect each customer's distinct sale dates into a sorted ``days`` array, bounded by the period length."""
    period_sales = period.rows_of(filter_sales(invoices), "invoice_ts")
    days = F.sort_array(F.collect_set(day_of("invoice_ts")))
    return period_sales.groupBy("customer_id").agg(days.alias("days"))


def customer_volumes(invoices: DataFrame, period: Period) -> DataFrame:
    """Sum net ``cases`` per customer over the period, excluding null customer IDs."""
    period_invoices = period.rows_of(invoices, "invoice_ts").where(
        F.col("customer_id").isNotNull()
    )
    return period_invoices.groupBy("customer_id").agg(
        exact_sum("total_cases").alias("cases")
    )
