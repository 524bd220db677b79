"""End-to-end daily job for one business: read its five input files and write the worksheet."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routebook.operators.worksheet import build_worksheet
from routebook.run import Run
from routebook.session import run_concurrently
from routebook.sinks.worksheet_csv import export_worksheet, export_worksheet_file
from routebook.sources.exports import read_csv_export, read_workbook_export
from routebook.sources.layouts import CSV_LAYOUTS, WORKBOOK_LAYOUTS


def worksheet_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run,
    output_dir: str,
    single_file: bool = True,
    text_ids: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Read the three CSV exports and two workbooks in ``data_dir`` and write the daily worksheet as CSV.

    All schedule and region lookup columns are passed through with their original headers.
    Returns the contents of the written files.

    Args:
        single_file: Write one file with numbered records in schedule order. This final step runs in
            a single task. If false, write a directory with one part file per task.
        text_ids: Compare customer IDs as strings, for businesses with non-integer IDs.
        date_format: Spark datetime pattern, such as ``dd.MM.yyyy``, for exports with non-standard dates.
    """
    layouts = [
        layout.with_type("customer_id", "string") if text_ids else layout
        for layout in CSV_LAYOUTS
    ]
    inputs = run_concurrently(
        spark,
        *(
            partial(
                read_csv_export,
                spark,
                f"{data_dir}/{layout.file_name}",
                layout,
                date_format,
            )
            for layout in layouts
        ),
        *(
            partial(
                read_workbook_export, spark, f"{data_dir}/{layout.file_name}", layout
            )
            for layout in WORKBOOK_LAYOUTS
        ),
    )
    export = export_worksheet_file if single_file else export_worksheet
    return export(build_worksheet(*inputs, run), output_dir, run.lookback_days)
