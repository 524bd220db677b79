"""Upsert daily worksheets into a history table so that later runs correct earlier ones."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import timestamp_literal
from routebook.operators.sales import filter_received_by
from routebook.operators.worksheet import build_worksheet
from routebook.run import DEFAULT_RUN, Run
from routebook.schemas import WORKSHEET_COLUMNS
from routebook.sinks.tables import StoredTable
from routebook.sources.tables import Tables
from routebook.workspace import resolve_output_dir

HISTORY_SCHEMA = (
    "expected_day date, customer_id bigint, territory string, net_cases double, service_status string, "
    "outcome string, first_outcome string, changed_ts timestamp_ntz, run_ts timestamp_ntz"
)


def worksheet_history_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
    num_runs: int = 4,
) -> DataFrame:
    """Upsert the worksheets of the last ``num_runs`` daily runs into a history table, and return that table.

    The Saturday, Sunday and Monday runs all evaluate Friday using the data received by their run time, so
    later runs correct Friday's rows. ``first_outcome`` preserves the initial outcome, and ``changed_ts`` is
    the time of the run that last changed the outcome. Runs that are already merged are skipped.
    """
    stops, invoices, surveys, calendar, territories = Tables(spark, data_dir).exports()
    stops = stops.select(*WORKSHEET_COLUMNS["stops"])
    history = open_history(spark, resolve_output_dir(spark, output_dir))
    for days_ago in reversed(range(num_runs)):
        daily_run = replace(run, time=run.time - timedelta(days=days_ago))
        received = filter_received_by(invoices, daily_run), filter_received_by(
            surveys, daily_run
        )
        upsert_worksheet(
            history,
            build_worksheet(stops, *received, calendar, territories, daily_run),
            daily_run,
        )
    return history.read().drop("run_ts")


def open_history(spark: SparkSession, output_dir: str) -> StoredTable:
    """Open the ``output_dir/worksheet_history`` table, partitioned by ``expected_day``."""
    return StoredTable(
        spark, f"{output_dir}/worksheet_history", HISTORY_SCHEMA, "expected_day"
    )


def upsert_worksheet(history: StoredTable, worksheet: DataFrame, run: Run) -> None:
    """Idempotently upsert one run's worksheet. Only its ``expected_day`` partition is read and rewritten."""
    run_ts = timestamp_literal(run.time)
    partitions = [run.expected_day.isoformat()]
    existing = history.read(partitions)
    updates = worksheet.withColumns(
        {"first_outcome": F.col("outcome"), "changed_ts": run_ts, "run_ts": run_ts}
    )

    # Each merge key has at most two rows: the existing row and this run's update.
    is_unchanged = F.min("outcome") == F.max("outcome")
    merged = (
        existing.unionByName(updates.select(*existing.columns))
        .groupBy("expected_day", "customer_id")
        .agg(
            *(
                F.max_by(name, "run_ts").alias(name)
                for name in ("territory", "net_cases", "service_status")
            ),
            F.max_by("outcome", "run_ts").alias("outcome"),
            F.min_by("first_outcome", "run_ts").alias("first_outcome"),
            F.when(is_unchanged, F.min("changed_ts"))
            .otherwise(F.max("changed_ts"))
            .alias("changed_ts"),
            F.max("run_ts").alias("run_ts"),
        )
    )
    history.commit(merged, replacing=partitions, label=f"run {run.time.isoformat()}")
