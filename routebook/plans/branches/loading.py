"""Load all branches' files into typed tables and quarantine invalid files and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.functions.dates import day_of
from routebook.operators.calendar import with_slot_codes
from routebook.schemas import DAY_COLUMNS
from routebook.session import run_concurrently
from routebook.sinks.set_aside import open_quarantine
from routebook.sinks.tables import StoredTable, hash_bucket
from routebook.sources.csv_records import parse_and_validate_records
from routebook.sources.files import (
    get_valid_records,
    filter_layout_files,
    matches_layout_path,
    get_validation_errors,
)
from routebook.sources.layouts import (
    CALENDAR,
    CSV_LAYOUTS,
    INVOICES,
    STOPS,
    SURVEYS,
    TERRITORIES,
    Layout,
)
from routebook.sources.tables import Tables
from routebook.sources.workbooks import parse_and_validate_workbooks
from routebook.workspace import materialize, resolve_output_dir


def load_stop_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load branch stop schedules into one typed table; ``record_no`` preserves each file's row order."""
    return load_csv_files(
        Tables(spark, data_dir).csv_files, STOPS, resolve_output_dir(spark, output_dir)
    )


def load_invoice_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load branch invoice exports into one typed table, partitioned by invoice date."""
    return load_csv_files(
        Tables(spark, data_dir).csv_files,
        INVOICES,
        resolve_output_dir(spark, output_dir),
    )


def load_survey_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load branch no-sale surveys, including free text, into one typed table, partitioned by date."""
    return load_csv_files(
        Tables(spark, data_dir).csv_files,
        SURVEYS,
        resolve_output_dir(spark, output_dir),
    )


def load_calendar_workbooks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load branch route calendars and map their weekday and phase names to codes."""
    return load_calendars(
        Tables(spark, data_dir).workbook_files, resolve_output_dir(spark, output_dir)
    )


def load_territory_workbooks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load branch region lookup tables; ``is_first`` flags the row used for each territory."""
    return load_territories(
        Tables(spark, data_dir).workbook_files, resolve_output_dir(spark, output_dir)
    )


def csv_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid CSV files and records, with each error's location and cause for the branch to fix.

    A file's entries in ``output_dir/quarantine`` replace its previous ones, so reruns are idempotent
    and entries for corrected files are removed.
    """
    files = Tables(spark, data_dir).csv_files
    quarantine = open_quarantine(spark, resolve_output_dir(spark, output_dir))
    errors = get_validation_errors(parse_and_validate_records(files, *CSV_LAYOUTS))
    quarantine.reload(
        errors, files.where(matches_layout_path(CSV_LAYOUTS)).select("file_path")
    )
    return quarantine.read().where(matches_layout_path(CSV_LAYOUTS))


def load_csv_files(csv_files: DataFrame, layout: Layout, output_dir: str) -> DataFrame:
    """Load the files matching ``layout`` into ``output_dir/branch_TABLE`` and return the full table."""
    return _upsert_file_rows(
        parse_and_validate_records(csv_files, layout), csv_files, layout, output_dir
    )


def load_calendars(workbook_files: DataFrame, output_dir: str) -> DataFrame:
    """Load the given calendars into ``output_dir/branch_route_calendar`` and return the full table."""
    records = with_slot_codes(parse_and_validate_workbooks(workbook_files, CALENDAR))
    return _upsert_file_rows(
        records, workbook_files, CALENDAR, output_dir
    ).withColumnRenamed("record_no", "row_no")


def load_territories(workbook_files: DataFrame, output_dir: str) -> DataFrame:
    """Load the given region lookup tables into ``output_dir/branch_territories`` and return the full table."""
    # Each window partition comes from a single sheet, which the file format limits to about a million rows.
    first_record_no = F.min("record_no").over(Window.partitionBy("branch", "territory"))
    records = parse_and_validate_workbooks(workbook_files, TERRITORIES).withColumn(
        "is_first", F.col("record_no") == first_record_no
    )
    return _upsert_file_rows(
        records, workbook_files, TERRITORIES, output_dir
    ).withColumnRenamed("record_no", "row_no")


def _upsert_file_rows(
    records: DataFrame, files: DataFrame, layout: Layout, output_dir: str
) -> DataFrame:
    """Replace everything previously loaded from these files with their current valid records and errors.

    Old rows are removed even if a file now yields no rows or its dates have changed. Invoices and surveys
    are partitioned by date, and the other tables by a hash of the branch.
    """
    spark = files.sparkSession
    layout_files = filter_layout_files(files, layout)
    records = materialize(records)
    valid_records = get_valid_records(records)

    date_partitions = (
        (date_col, day_of(timestamp_col))
        for timestamp_col, date_col in DAY_COLUMNS.items()
        if timestamp_col in valid_records.columns
    )
    partition_col, partition_expr = next(
        date_partitions, ("bucket", hash_bucket("branch"))
    )
    valid_records = valid_records.withColumn(partition_col, partition_expr)

    table = StoredTable(
        spark,
        f"{output_dir}/branch_{layout.table}",
        valid_records.schema,
        partition_col,
    )
    run_concurrently(
        spark,
        lambda: table.reload(valid_records, layout_files.select("branch")),
        lambda: open_quarantine(spark, output_dir).reload(
            get_validation_errors(records), layout_files.select("file_path")
        ),
    )
    return table.read().drop(partition_col)
