"""Load head office invoices and surveys into day-partitioned tables so the daily job avoids a full scan."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import day_of
from routebook.functions.quantities import exact_sum, is_order
from routebook.operators.keyed import union_tables
from routebook.operators.sales import split_by_arrival
from routebook.run import DEFAULT_RUN, Run
from routebook.schemas import DAY_COLUMNS, TIMESTAMP_COLUMNS
from routebook.session import run_concurrently
from routebook.sources.tables import Tables, open_landing_table
from routebook.workspace import resolve_output_dir


def land_exports_by_day(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Load invoices and surveys into landing tables partitioned by day, and return daily control totals.

    Pass ``output_dir`` as the daily job's ``store_dir`` to read these tables. Rows are stored unchanged,
    in three batches by arrival time. Reruns append only new rows, regardless of how late they arrive.
    ``cases`` is the sum of finite quantities for each invoice day.
    """
    tables = Tables(spark, data_dir)
    store_dir = resolve_output_dir(spark, output_dir)

    def ingest_table(name: str) -> DataFrame:
        for batch in split_by_arrival(tables.read(name), run):
            land(batch, name, store_dir)
        return (
            open_landing_table(spark, store_dir, name)
            .read()
            .withColumnRenamed(DAY_COLUMNS[TIMESTAMP_COLUMNS[name]], "stored_day")
        )

    invoices, surveys = run_concurrently(
        spark, *(partial(ingest_table, name) for name in TIMESTAMP_COLUMNS)
    )
    landed = union_tables(
        invoices.withColumn("source", F.lit("invoice")),
        surveys.withColumn("source", F.lit("survey")),
    )
    finite_cases = F.when(is_order(F.abs("total_cases")), F.col("total_cases"))
    return landed.groupBy("source", "stored_day").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.when(F.col("source") == "invoice", exact_sum(finite_cases)).alias("cases"),
    )


def land(batch: DataFrame, table_name: str, store_dir: str) -> None:
    """Append a batch to the ``invoices`` or ``surveys`` landing table in one commit, skipping existing rows."""
    ts_col = TIMESTAMP_COLUMNS[table_name]
    open_landing_table(batch.sparkSession, store_dir, table_name).add_unseen(
        batch.withColumn(DAY_COLUMNS[ts_col], day_of(ts_col))
    )
