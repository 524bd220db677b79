"""Detect gaps in the invoice number sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.functions.dates import day_of
from routebook.operators.keyed import first_per_key, lookup
from routebook.operators.ranking import compute_global_running_totals
from routebook.operators.schedule import home_stops
from routebook.operators.skew import Dimension
from routebook.plans.visits.log import open_visits
from routebook.run import DEFAULT_RUN, Run
from routebook.sources.tables import Tables
from routebook.workspace import materialize

_BLOCK_BITS = 16


def invoice_number_gaps(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find ranges of missing invoice numbers and the routes whose apparently missed visits they may explain.

    ``day_before`` and ``day_after`` come from the first invoice rows with the numbers bounding the gap. If both
    have the same date and customer territory, the gap is attributed to that route, and ``open_visits`` counts
    the route's visits with neither an invoice nor a survey.
    """
    tables = Tables(spark, data_dir)
    numbered_invoices = tables.invoices.where(
        F.col("invoice_no").isNotNull()
    ).withColumn("day", day_of("invoice_ts"))
    invoice = F.struct("invoice_no", "customer_id", "day").alias("invoice")
    gaps = _find_gap_bounds(
        first_per_key(numbered_invoices, ["invoice_no"]).select(invoice)
    )

    territory_dim = Dimension(
        home_stops(tables.stops).select("customer_id", "territory"), "customer_id"
    )
    gaps = gaps.withColumn("seq", F.col("below.invoice_no"))
    for side in ("below", "above"):
        enriched_gaps = territory_dim.add_to(
            gaps.withColumn("customer_id", F.col(f"{side}.customer_id"))
        )
        gaps = enriched_gaps.withColumnRenamed("territory", f"territory_{side}")
    same_route = (F.col("below.day") == F.col("above.day")) & (
        F.col("territory_below") == F.col("territory_above")
    )
    gaps = gaps.withColumns(
        {
            "territory": F.when(same_route, F.col("territory_below")),
            "visit_day": F.col("below.day"),
        }
    )

    open_visit_counts = (
        open_visits(tables, run).groupBy("territory", "visit_day").count()
    )
    return lookup(gaps, open_visit_counts, ["territory", "visit_day"]).select(
        (F.col("below.invoice_no") + 1).alias("first_missing"),
        (F.col("above.invoice_no") - 1).alias("last_missing"),
        F.col("below.day").alias("day_before"),
        F.col("above.day").alias("day_after"),
        "territory",
        F.when(F.col("territory").isNotNull(), F.zeroifnull("count")).alias(
            "open_visits"
        ),
    )


def _find_gap_bounds(invoices: DataFrame) -> DataFrame:
    """Return the ``invoice`` immediately ``below`` and ``above`` each gap. Invoice numbers must be distinct.

    Adjacent invoices are compared within blocks of consecutive numbers, then across block boundaries.
    """
    block_window = Window.partitionBy(
        F.shiftright("invoice.invoice_no", _BLOCK_BITS)
    ).orderBy("invoice.invoice_no")
    adjacent_pairs = invoices.select(
        F.col("invoice").alias("below"),
        F.lead("invoice").over(block_window).alias("above"),
        F.first("invoice").over(block_window).alias("first"),
    )
    is_gap = F.col("above.invoice_no") - 1 > F.col("below.invoice_no")
    is_block_end = F.col("above").isNull()
    boundaries = materialize(adjacent_pairs.where(is_gap | is_block_end))

    blocks, _ = compute_global_running_totals(
        boundaries.where(is_block_end), ["below.invoice_no"], rank=F.lit(1)
    )
    next_blocks = blocks.where("rank > 1").select(
        (F.col("rank") - 1).alias("rank"), F.col("first").alias("above")
    )
    cross_block_pairs = blocks.select("rank", "below").join(next_blocks, "rank")
    return materialize(
        boundaries.select("below", "above")
        .union(cross_block_pairs.drop("rank"))
        .where(is_gap)
    )
