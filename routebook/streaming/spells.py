"""Sessionize each customer's sales into buying spells (periods of continuous purchasing)."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.folders import Journal
from routebook.functions.dates import CYCLE_DAYS, day_of, days, timestamp_literal
from routebook.operators.sales import filter_sales
from routebook.run import DEFAULT_RUN, Run
from routebook.schemas import InputError
from routebook.sinks.tables import COMPACTION_INTERVAL, StoredTable, hash_bucket
from routebook.sources.tables import Tables
from routebook.streaming.feed import Feed
from routebook.workspace import resolve_output_dir

SPELLS_SCHEMA = "customer_id bigint, first_sale_ts timestamp_ntz, last_sale_ts timestamp_ntz, invoices bigint, bucket int"


def stream_buying_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Track buying spells to identify customers who have lapsed for over a cycle or have reactivated."""
    invoices = Tables(spark, data_dir).stream("invoices")
    return buying_spells_feed(
        invoices, run.time, resolve_output_dir(spark, output_dir)
    ).catch_up()


def buying_spells_feed(
    invoices: DataFrame,
    as_of: datetime,
    output_dir: str,
    compaction_interval: int = COMPACTION_INTERVAL,
) -> Feed:
    """Build a feed that sessionizes sales up to ``as_of`` into spells, with a maximum gap of one cycle.

    Each micro-batch appends its own spells. ``result`` merges them on read, and the table is compacted
    every ``compaction_interval`` batches. Sales after ``as_of`` are stored outside any spell, so a restart
    with a later ``as_of`` can resume from the same table and include them once they are in range.

    Raises:
        InputError: The table has already been sessionized up to a time later than ``as_of``.
    """
    spark = invoices.sparkSession
    feed_dir = f"{output_dir}/buying_spells"
    spells_table = StoredTable(spark, f"{feed_dir}/spells", SPELLS_SCHEMA, "bucket")
    as_of_journal = Journal(spark, f"{feed_dir}/_as_of")
    stored_as_of = datetime.fromisoformat(as_of_journal.settle(as_of.isoformat()))
    if as_of < stored_as_of:
        raise InputError(
            f"{feed_dir} holds the spells as of {stored_as_of}, and cannot go back to {as_of}"
        )
    if as_of > stored_as_of:
        as_of_journal.append(as_of.isoformat())
    merge_spells = partial(_merge_spells, as_of=as_of)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        spells_table.accumulate(
            merge_spells(batch_df), merge_spells, label, compaction_interval
        )

    def read_result() -> DataFrame:
        is_lapsed = F.col("last_sale_ts") < timestamp_literal(as_of) - days(CYCLE_DAYS)
        as_of_df = spells_table.read().where(
            F.col("last_sale_ts") <= timestamp_literal(as_of)
        )
        return merge_spells(as_of_df).drop("bucket").withColumn("lapsed", is_lapsed)

    boundary_cols = (
        F.col("invoice_ts").alias(name) for name in ("first_sale_ts", "last_sale_ts")
    )
    stream_df = filter_sales(invoices).select(
        "customer_id", *boundary_cols, F.lit(1).alias("invoices")
    )
    return Feed(feed_dir, stream_df, process_batch, read_result, [spells_table])


def _merge_spells(pieces: DataFrame, as_of: datetime) -> DataFrame:
    """Merge each customer's spells and sales that overlap or are at most one cycle apart.

    Rows that start in the same 28-day block always belong to the same spell, so they are pre-aggregated
    and the window sorts blocks rather than invoices. Each timestamp after ``as_of`` stays a separate row.
    """
    future_ts = F.when(
        F.col("first_sale_ts") > timestamp_literal(as_of), F.col("first_sale_ts")
    ).alias("ahead")
    cycle_block = F.floor(F.unix_date(day_of("first_sale_ts")) / CYCLE_DAYS)
    agg_exprs = [
        F.min("first_sale_ts").alias("first_sale_ts"),
        F.max("last_sale_ts").alias("last_sale_ts"),
        F.sum("invoices").alias("invoices"),
    ]
    customer_window = Window.partitionBy("customer_id", "ahead").orderBy(
        "first_sale_ts"
    )
    prev_max_end_ts = F.max("last_sale_ts").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.groupBy("customer_id", future_ts, cycle_block)
        .agg(*agg_exprs)
        .withColumn(
            "breaks", F.col("first_sale_ts") > prev_max_end_ts + days(CYCLE_DAYS)
        )
        .withColumn("spell", F.count_if("breaks").over(customer_window))
        .groupBy("customer_id", "ahead", "spell")
        .agg(*agg_exprs)
        .drop("ahead", "spell")
        .withColumn("bucket", hash_bucket("customer_id"))
    )
