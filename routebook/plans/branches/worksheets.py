"""Run the daily job for all branches at once, from raw files to exported worksheets."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.folders import encode_folder_name
from routebook.functions.dates import timestamp_literal
from routebook.functions.slots import SLOT_COLUMNS, is_valid_slot, slot_status
from routebook.operators.calendar import with_slot_codes
from routebook.operators.keyed import lookup, union_tables
from routebook.operators.worksheet import assess_stops
from routebook.run import DEFAULT_RUN, Run
from routebook.session import run_concurrently
from routebook.sinks.tables import overwrite_table
from routebook.sinks.worksheet_csv import EXPORT_NAME, export_branch_worksheets
from routebook.sources.csv_records import parse_and_validate_records
from routebook.sources.files import (
    get_valid_records,
    extract_branch,
    matches_layout_path,
    read_branch_folders,
)
from routebook.sources.layouts import CSV_LAYOUTS, TERRITORIES, WORKBOOK_LAYOUTS, Layout
from routebook.sources.tables import Tables
from routebook.sources.workbooks import parse_and_validate_workbooks
from routebook.workspace import materialize, resolve_output_dir

_FILES_PER_BRANCH = len(CSV_LAYOUTS) + len(WORKBOOK_LAYOUTS)

# Branch statuses and the validation errors that trigger them, in order of precedence.
_STATUS_OF_PROBLEMS = {
    "unreadable_file": ("empty_file", "unreadable_file"),
    "missing_column": ("missing_column",),
    "bad_record": ("extra_fields", "bad_value"),
}


class BranchRun(NamedTuple):
    """The rows of all exported worksheets and the preflight status of every branch."""

    worksheets: DataFrame
    statuses: DataFrame


def branch_preflight(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Validate branch files before the daily run and report which branches would fail and why.

    ``status`` is the first match among ``missing_file``, ``unreadable_file``, ``missing_column``,
    ``bad_record``, ``no_calendar_day``, ``unknown_word`` and ``ok``. Slot columns are set only for ``ok``.
    """
    return preflight(*Tables(spark, data_dir).open("csv_files", "workbook_files"), run)


def branch_worksheets(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job for every branch that passes preflight and return the combined worksheet rows."""
    files = Tables(spark, data_dir).open("csv_files", "workbook_files")
    return run_branches(*files, run, resolve_output_dir(spark, output_dir)).worksheets


def worksheets_from_branch_folders(
    spark: SparkSession, data_dir: str, *, run: Run, output_dir: str
) -> DataFrame:
    """Run the daily job on a directory of raw branch files and return the branch statuses, failures first."""
    statuses = run_branches(
        *read_branch_folders(spark, data_dir), run, output_dir
    ).statuses
    return statuses.orderBy(F.col("status") == "ok", "branch")


def preflight(csv_files: DataFrame, workbook_files: DataFrame, run: Run) -> DataFrame:
    """Return the preflight status of every branch with at least one input file."""
    return _compute_branch_statuses(
        csv_files, workbook_files, *_validate_files(csv_files, workbook_files, run)
    )


def run_branches(
    csv_files: DataFrame, workbook_files: DataFrame, run: Run, output_dir: str
) -> BranchRun:
    """Export each valid branch's worksheet and write all branch statuses to ``output_dir/branch_status``.

    Each status row includes the worksheet's ``folder``. A failed branch keeps its previous worksheet and
    does not affect the others. All branches share one query plan, with the branch included in every key.
    Files are parsed once, so validation and processing see the same data.
    """
    parse_tasks = (
        partial(materialize, df)
        for df in _validate_files(csv_files, workbook_files, run)
    )
    csv_records, sheet_rows = run_concurrently(csv_files.sparkSession, *parse_tasks)
    folder = F.concat(F.lit(f"{EXPORT_NAME}/branch="), encode_folder_name("branch"))
    statuses = _compute_branch_statuses(
        csv_files, workbook_files, csv_records, sheet_rows
    ).withColumn("folder", folder)
    statuses = overwrite_table(statuses, f"{output_dir}/branch_status", "status")
    slots = statuses.where(F.col("status") == "ok").select("branch", *SLOT_COLUMNS)

    stops, invoices, surveys = (
        _select_accepted_rows(csv_records, layout) for layout in CSV_LAYOUTS
    )
    due_stops = lookup(stops, slots, slots.columns, "left_semi")
    worksheets = assess_stops(
        due_stops,
        invoices,
        surveys,
        _select_accepted_rows(sheet_rows, TERRITORIES),
        run,
        scope=["branch"],
    )
    worksheets = materialize(worksheets.drop("evidence"))
    export_branch_worksheets(worksheets, slots, output_dir, run.lookback_days)
    return BranchRun(worksheets.drop("seq"), statuses)


def _validate_files(
    csv_files: DataFrame, workbook_files: DataFrame, run: Run
) -> list[DataFrame]:
    """Validate CSV records and sheet rows in one scan per table, keeping all errors and the rows the run needs."""
    expected_day = timestamp_literal(run.expected_day)
    has_error = F.col("problem").isNotNull()
    is_recent = (F.col("invoice_ts") >= timestamp_literal(run.cutoff)) | (
        F.col("survey_ts") == expected_day
    )
    csv_records = parse_and_validate_records(csv_files, *CSV_LAYOUTS).where(
        has_error | is_recent | is_valid_slot()
    )
    is_required = (F.col("calendar_ts") == expected_day) | matches_layout_path(
        [TERRITORIES]
    )
    sheet_rows = parse_and_validate_workbooks(workbook_files, *WORKBOOK_LAYOUTS).where(
        has_error | is_required
    )
    return [
        df.drop("invoice_no", "column_name", "raw_value")
        for df in (csv_records, sheet_rows)
    ]


def _select_accepted_rows(records: DataFrame, layout: Layout) -> DataFrame:
    layout_cols = [name for name in layout.names if name in records.columns]
    return get_valid_records(records.where(matches_layout_path([layout]))).select(
        "branch", F.col("record_no").alias("seq"), *layout_cols
    )


def _compute_branch_statuses(
    csv_files: DataFrame,
    workbook_files: DataFrame,
    csv_records: DataFrame,
    sheet_rows: DataFrame,
) -> DataFrame:
    """Aggregate file paths, validation errors and the expected day's calendar rows into one status per branch."""
    calendar_seq = F.when(F.col("calendar_ts").isNotNull(), F.col("record_no")).alias(
        "seq"
    )
    status_inputs = union_tables(
        csv_files.select(
            extract_branch().alias("branch"),
            matches_layout_path(CSV_LAYOUTS).alias("found"),
        ),
        workbook_files.select(
            extract_branch().alias("branch"),
            matches_layout_path(WORKBOOK_LAYOUTS).alias("found"),
        ),
        sheet_rows.select("branch", "problem", calendar_seq, "day_name", "phase_name"),
        csv_records.select("branch", "problem"),
    )
    branches = status_inputs.groupBy("branch").agg(
        F.count_if("found").cast("int").alias("files_found"),
        *(
            F.bool_or(F.col("problem").isin(*error_types)).alias(name)
            for name, error_types in _STATUS_OF_PROBLEMS.items()
        ),
        F.count("seq").alias("calendar_rows"),
        F.min_by("day_name", "seq").alias("day_name"),
        F.min_by("phase_name", "seq").alias("phase_name"),
    )

    status = F.when(F.col("files_found") < _FILES_PER_BRANCH, "missing_file")
    for name in _STATUS_OF_PROBLEMS:
        status = status.when(F.col(name), name)
    slot_codes = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name)
        for name in SLOT_COLUMNS
    ]
    return (
        with_slot_codes(branches.where(F.col("branch").isNotNull()))
        .withColumn("status", status.otherwise(slot_status(F.col("calendar_rows") > 0)))
        .select("branch", "status", "files_found", *slot_codes)
    )
