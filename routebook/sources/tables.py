"""Batch and streaming readers for the input tables in a data directory."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routebook.schemas import DAY_COLUMNS, SCHEMAS, TIMESTAMP_COLUMNS
from routebook.session import enable_skew_join_optimization, run_concurrently
from routebook.sinks.tables import StoredTable

# Maximum micro-batch size, so a stream checkpoints its progress while processing a backlog.
_BATCH_BYTES = 256 * 2**30
# By default Spark ignores files over a week older than the newest one, such as restored exports.
_MAX_FILE_AGE = "36500d"


def open_landing_table(spark: SparkSession, store_dir: str, name: str) -> StoredTable:
    """Open the date-partitioned landing table for ``invoices`` or ``surveys``."""
    partition_col = DAY_COLUMNS[TIMESTAMP_COLUMNS[name]]
    return StoredTable(
        spark,
        f"{store_dir}/landed_{name}",
        f"{SCHEMAS[name]}, {partition_col} date",
        partition_col,
    )


class Tables:
    """Lazy reader for a directory where each table is a Parquet file or directory named ``NAME.parquet``.

    If ``store_dir`` is set, invoices and surveys come from the landing tables written by ``land_exports_by_day``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ) -> None:
        enable_skew_join_optimization(spark)
        self.spark = spark
        self._data_dir = data_dir
        self._store_dir = store_dir
        self._opened: dict[str, DataFrame] = {}

    def read(self, name: str, since: date | None = None) -> DataFrame:
        """Read a table using the schema of its files, so that missing columns can be detected.

        ``since`` is a partition pruning hint: for landing tables, earlier partitions are not even listed.
        """
        if self._store_dir and name in TIMESTAMP_COLUMNS:
            table = open_landing_table(self.spark, self._store_dir, name)
            # ISO dates sort lexicographically. Null and signed-year partitions are left for Spark to prune.
            return table.read(
                day
                for day in table.partitions
                if not (since and "0" < day < since.isoformat())
            )
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(
                f"{self._data_dir}/{name}.parquet"
            )
        return self._opened[name]

    def open(self, *names: str, since: date | None = None) -> list[DataFrame]:
        """Open multiple tables, listing their files concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.read, name, since) for name in names)
        )

    def exports(self, since: date | None = None) -> list[DataFrame]:
        """Return the stops, invoices, surveys, calendar and territories tables, in that order."""
        return self.open(
            "stops", "invoices", "surveys", "route_calendar", "territories", since=since
        )

    def stream(self, name: str) -> DataFrame:
        """Stream a table's existing and new files, including subdirectories, using its declared schema."""
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=_BATCH_BYTES,
            maxFileAge=_MAX_FILE_AGE,
            recursiveFileLookup=True,
        )
        # A literal streaming path must be a directory, whereas a glob can also match a single file.
        return reader.schema(SCHEMAS[name]).parquet(
            f"{self._data_dir}/{{{name}.parquet}}"
        )

    @property
    def stops(self) -> DataFrame:
        """The schedule of each customer's slots in the four-week cycle."""
        return self.read("stops")

    @property
    def invoices(self) -> DataFrame:
        """The invoices, with billed quantities."""
        return self.read("invoices")

    @property
    def surveys(self) -> DataFrame:
        """The surveys recording why a visit ended without a sale."""
        return self.read("surveys")

    @property
    def calendar(self) -> DataFrame:
        """The route calendar, which maps each date to a schedule slot."""
        return self.read("route_calendar")

    @property
    def territories(self) -> DataFrame:
        """The territory-to-region lookup table."""
        return self.read("territories")

    @property
    def csv_files(self) -> DataFrame:
        """The branches' CSV exports, one row per file."""
        return self.read("csv_files")

    @property
    def workbook_files(self) -> DataFrame:
        """The branches' workbooks, one row per file."""
        return self.read("workbook_files")
