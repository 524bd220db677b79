"""Estimate distinct buyer counts and order size quantiles using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.functions.dates import CYCLE_DAYS, cycle_start, day_of, month_start
from routebook.functions.quantities import is_order
from routebook.functions.sketches import estimate_distinct_count, distinct_sketch
from routebook.operators.sales import filter_sales
from routebook.operators.schedule import customer_regions, home_stops, with_customer
from routebook.operators.series import fill_missing_days
from routebook.run import DEFAULT_RUN, Period, Run
from routebook.sinks.tables import overwrite_table
from routebook.sources.tables import Tables
from routebook.workspace import resolve_output_dir

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_lookback_buyers(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct buyers per region and day over trailing lookback and cycle-length windows.

    One HyperLogLog sketch per region and day is stored in ``output_dir/daily_buyers``. Sketches can
    be merged, so any period can be queried without rescanning the invoices.
    """
    tables = Tables(spark, data_dir)
    historical_sales = run.history.rows_of(filter_sales(tables.invoices), "invoice_ts")
    sketches = (
        with_customer(
            historical_sales, customer_regions(tables.stops, tables.territories)
        )
        .groupBy("region", day_of("invoice_ts").alias("sale_day"))
        .agg(distinct_sketch("customer_id").alias("buyers"))
        .withColumn("month", month_start("sale_day"))
    )
    stored_sketches = overwrite_table(
        sketches, f"{resolve_output_dir(spark, output_dir)}/daily_buyers", "month"
    )
    return estimate_rolling_buyers(
        stored_sketches, run.history, [run.lookback_days, CYCLE_DAYS]
    )


def estimate_rolling_buyers(
    sketches: DataFrame, period: Period, window_sizes: Sequence[int]
) -> DataFrame:
    """Merge a period's daily sketches into a ``buyers_Nd`` estimate for each N-day window ending on ``end_day``."""
    window = Window.partitionBy("region").orderBy("sale_day")
    merged = {
        f"buyers_{n}d": F.hll_union_agg("buyers").over(window.rowsBetween(1 - n, 0))
        for n in window_sizes
    }
    daily_sketches = fill_missing_days(
        sketches.select("region", "sale_day", "buyers"), "region", "sale_day", period
    )
    return daily_sketches.withColumns(merged).select(
        "region",
        F.col("sale_day").alias("end_day"),
        *(estimate_distinct_count(name).alias(name) for name in merged),
    )


def approx_order_size_quantiles(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate p50, p90 and p99 order sizes per channel and closed cycle, for truck load planning.

    ``orders`` is an exact count. Each quantile is an observed quantity within 0.05% of the true rank.
    """
    tables = Tables(spark, data_dir)
    orders = run.closed_cycles.rows_of(tables.invoices, "invoice_ts").where(is_order())
    quantiles = F.percentile_approx(
        "total_cases", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_customer(orders, home_stops(tables.stops).select("customer_id", "channel"))
        .groupBy(
            "channel", cycle_start("invoice_ts", run.history_start).alias("cycle_start")
        )
        .agg(
            F.count("*").alias("orders"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
