"""Deduplicate resent invoices into a ledger of latest versions and measure the impact of superseded ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.folders import Journal
from routebook.functions.dates import day_of
from routebook.functions.quantities import exact_sum, nan_to_null
from routebook.operators.keyed import union_tables
from routebook.operators.sales import split_by_arrival
from routebook.operators.skew import find_hot_keys
from routebook.run import DEFAULT_RUN, Run
from routebook.schemas import SCHEMAS
from routebook.session import run_concurrently
from routebook.sinks.set_aside import open_unnumbered, get_unnumbered_invoices
from routebook.sinks.tables import StoredTable
from routebook.sources.tables import Tables
from routebook.workspace import resolve_output_dir

LEDGER_SCHEMA = (
    "invoice_no bigint, seq bigint, customer_id bigint, invoice_ts timestamp_ntz, total_cases double, "
    "received_ts timestamp_ntz, versions bigint, bucket int"
)

_NUM_BUCKETS = 1024
_INITIAL_LOAD_BLOCKS = 16
_MIN_BLOCK_SIZE = 2**15
_ROWS_PER_TASK = 500_000


class Ledger:
    """Maintain the latest version of each invoice in ``output_dir/invoice_ledger``.

    Rows with an invoice number are first appended to a log, skipping any already logged (compared on all
    columns, including ``seq``). The new rows are then upserted into the ledger, so loads may overlap and a
    later export adds only its new rows.

    Blocks of consecutive invoice numbers are assigned to partitions round-robin. Numbers are issued
    sequentially, so a load rewrites only a few partitions, and a date correction never changes a row's
    partition. The block size is ``block_size`` if given, or else derived from the initial load, and is
    fixed for the lifetime of the ledger.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, block_size: int | None = None
    ) -> None:
        path = f"{output_dir}/invoice_ledger"
        self.current = StoredTable(spark, path, LEDGER_SCHEMA, "bucket")
        self.log = StoredTable(
            spark,
            f"{output_dir}/invoice_versions",
            f"{SCHEMAS['invoices']}, bucket int",
            "bucket",
        )
        self.unnumbered = open_unnumbered(spark, output_dir)
        self._layout = Journal(spark, f"{path}/_layout")
        self._block_size = block_size

    def apply(self, invoices: DataFrame) -> None:
        """Upsert the load's unprocessed rows and quarantine those without an invoice number."""
        run_concurrently(
            invoices.sparkSession,
            lambda: self._add(invoices.where(F.col("invoice_no").isNotNull())),
            lambda: self.unnumbered.add_unseen(get_unnumbered_invoices(invoices)),
        )

    def _add(self, invoices: DataFrame) -> None:
        _, layout = self._layout.latest()
        if layout is None:
            if invoices.isEmpty():
                return
            layout = {
                "block_size": self._block_size or _choose_block_size(invoices),
                "buckets": _NUM_BUCKETS,
            }
            self._layout.publish(1, layout)
        bucket = F.pmod(
            F.floor(F.col("invoice_no") / layout["block_size"]), layout["buckets"]
        )
        self._catch_up()
        self.log.add_unseen(
            invoices.withColumn("bucket", bucket), f"load {len(self.log.labels) + 1}"
        )
        self._catch_up()

    def _catch_up(self) -> None:
        """Merge the latest logged load into the ledger if it is still pending."""
        for load_label in self.log.labels - self.current.labels:
            versions = self.log.read(label=load_label).withColumns(
                {"total_cases": nan_to_null(), "versions": F.lit(1)}
            )
            self.current.merge(
                versions, _get_latest_versions_by_bucket, load_label, clustered=True
            )


def get_latest_versions(versions: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the most recently received row per invoice number, with ``versions`` summed over its rows.

    A null ``received_ts`` sorts earliest, and ties go to the higher ``seq``. The ``extra_keys`` columns
    must be functionally dependent on the invoice number and are kept in the output.
    """
    latest = F.max(
        F.struct("received_ts", "seq", "customer_id", "invoice_ts", "total_cases")
    )
    grouped = versions.groupBy(*extra_keys, "invoice_no").agg(
        latest.alias("latest"), F.sum("versions").alias("versions")
    )
    return grouped.select(*extra_keys, "invoice_no", "latest.*", "versions")


def invoice_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert an export into the invoice ledger and return the updated ledger.

    The export is merged in three loads: rows received before, during and after the last complete cycle.
    Later calls with the same ``output_dir`` are incremental and merge only new rows.
    """
    ledger = Ledger(spark, resolve_output_dir(spark, output_dir))
    for load in split_by_arrival(Tables(spark, data_dir).invoices, run):
        ledger.apply(load)
    return ledger.current.read().drop("bucket")


def resent_invoice_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much superseded invoice versions overstate each customer's daily volume.

    The worksheet sums all versions. Here, every row counts once as reported, and each latest version once
    more as current. The difference is the superseded volume, which avoids a join back on invoice number.
    """
    invoices = Tables(spark, data_dir).invoices
    has_invoice_no = F.col("invoice_no").isNotNull()
    latest_versions = get_latest_versions(
        invoices.where(has_invoice_no).withColumn("versions", F.lit(1))
    )
    entry_cols = ["customer_id", day_of("invoice_ts").alias("sale_day"), "total_cases"]
    entries = union_tables(
        invoices.select(
            *entry_cols,
            F.lit(1).alias("reported"),
            (~has_invoice_no).cast("int").alias("current"),
        ),
        latest_versions.select(
            *entry_cols, F.lit(0).alias("reported"), F.lit(1).alias("current")
        ),
    )
    cases = F.col("total_cases")
    superseded_weight = F.col("reported") - F.col("current")
    return (
        entries.where(F.col("customer_id").isNotNull() & F.col("sale_day").isNotNull())
        .groupBy("customer_id", "sale_day")
        .agg(
            F.sum(superseded_weight).alias("superseded_rows"),
            exact_sum(cases * F.col("reported")).alias("reported_cases"),
            exact_sum(cases * F.col("current")).alias("current_cases"),
            exact_sum(cases * superseded_weight).alias("overstated_cases"),
        )
        .where(F.col("superseded_rows") > 0)
    )


def _get_latest_versions_by_bucket(versions: DataFrame) -> DataFrame:
    """Apply ``get_latest_versions`` in bucket order, using one shuffle and one sort that the write reuses.

    Most invoice numbers occur once, so pre-aggregating all rows before the shuffle would add a needless
    sort. Only hot keys that would overload a task are pre-aggregated.
    """
    if hot_keys := find_hot_keys(versions, "invoice_no"):
        is_hot = F.col("invoice_no").isin(hot_keys)
        versions = versions.where(~is_hot).unionByName(
            get_latest_versions(versions.where(is_hot), "bucket")
        )
    partitioned = versions.repartitionByRange(
        versions.count() // _ROWS_PER_TASK + 1, "bucket", "invoice_no"
    )
    return get_latest_versions(partitioned, "bucket")


def _choose_block_size(invoices: DataFrame) -> int:
    """Choose a size that fits most invoice numbers into a few blocks, leaving most partitions free for growth."""
    p5, p95 = invoices.agg(
        F.percentile_approx("invoice_no", [0.05, 0.95], 100)
    ).first()[0]
    return max((p95 - p5) // _INITIAL_LOAD_BLOCKS, _MIN_BLOCK_SIZE)
