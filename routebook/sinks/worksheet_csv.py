"""CSV export of the worksheet with business-facing column headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.folders import Folder, encode_folder_name
from routebook.functions.columns import column
from routebook.functions.dates import day_of
from routebook.functions.outcomes import NO_SALE
from routebook.session import get_shuffle_partitions
from routebook.workspace import materialize, resolve_output_dir

EXPORT_NAME = "Stops_Worksheet.csv"

# Maps worksheet columns to CSV headers. Unlisted columns keep their names.
HEADERS = {
    "customer_id": "Customer ID",
    "territory": "Territory",
    "phase": "Phase",
    "day_of_week": "Day Of Week",
    "region": "Region",
    "expected_day": "Expected Day of Sale",
    "invoice_on_expected_day": "Invoice on Expected Day",
    "sale_made": "Sale Made on Expected Day?",
    "net_cases": "Net Sales for Expected Day",
    "positive_sale": "Positive Sale",
    "last_sale_date": "Last Sale Date",
    "last_sale_cases": "Last Sale Date Amount",
    "service_status": "Sale Complete On Expected Day?",
    "outcome": "Survey Results",
}

# Spark's defaults would escape quotes with a backslash, trim whitespace and drop NUL characters.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}


def format_for_export(worksheet: DataFrame, lookback_days: int) -> DataFrame:
    """Replace ``last_sale_ts`` with ``last_sale_date``: a second-precision string, or the no-sale label if null."""
    sale_ts = F.col("last_sale_ts")
    time_str = F.format_string(
        " %02d:%02d:%02d", F.hour(sale_ts), F.minute(sale_ts), F.second(sale_ts)
    )
    text = F.coalesce(
        F.concat(day_of(sale_ts).cast("string"), time_str),
        F.lit(NO_SALE.format(days=lookback_days)),
    )
    return worksheet.withColumn("last_sale_ts", text).withColumnRenamed(
        "last_sale_ts", "last_sale_date"
    )


def export_worksheet(
    worksheet: DataFrame, output_dir: str, lookback_days: int, single_file: bool = False
) -> DataFrame:
    """Write the folder ``Stops_Worksheet.csv`` in place of the last one, and return what it then holds.

    The worksheet is computed in full first, so an input that turns out to be unreadable leaves the
    earlier export alone. ``single_file`` asks for one part in the schedule's order, for people who
    open it in a spreadsheet; that part is written by one task.
    """
    df = materialize(format_for_export(worksheet, lookback_days))
    if single_file:
        df = df.repartition(1).sortWithinPartitions("seq")
    df = df.drop("seq")
    path = f"{output_dir}/{EXPORT_NAME}"
    df.withColumnsRenamed(HEADERS).write.options(header=True, **CSV_OPTIONS).mode(
        "overwrite"
    ).csv(path)
    reader = df.sparkSession.read.schema(df.withColumnsRenamed(HEADERS).schema)
    return (
        reader.options(header=True, multiLine=True, **CSV_OPTIONS)
        .csv(path)
        .toDF(*df.columns)
    )


def export_worksheet_file(
    worksheet: DataFrame, output_dir: str, lookback_days: int
) -> DataFrame:
    """Write the plain file ``Stops_Worksheet.csv`` in the schedule's order, in place of the last one.

    It is made in the shared folder and appears whole or not at all. Returns its records, with their ``row_no``.
    """
    spark = worksheet.sparkSession
    staging_dir = resolve_output_dir(spark, None)
    records = export_worksheet(worksheet, staging_dir, lookback_days, single_file=True)
    [part_file] = (
        name
        for name in Folder(spark, f"{staging_dir}/{EXPORT_NAME}").names()
        if name.startswith("part-")
    )
    Folder(spark, output_dir).replace(
        EXPORT_NAME, f"{staging_dir}/{EXPORT_NAME}/{part_file}"
    )
    return records.withColumn("row_no", F.monotonically_increasing_id() + 1)


def export_branch_worksheets(
    worksheets: DataFrame, branches: DataFrame, output_dir: str, lookback_days: int
) -> None:
    """Write ``Stops_Worksheet.csv/branch=NAME`` for each of ``branches``, and leave the others alone.

    A branch gets one part in its schedule's order, which is smaller than the one file it came from.
    The header travels as a row, so that a branch with nobody due still replaces its last worksheet.
    """
    df = format_for_export(worksheets, lookback_days)
    data_columns = [name for name in df.columns if name not in ("branch", "seq")]
    records = df.select(
        "branch", "seq", *(column(name).cast("string") for name in data_columns)
    )
    header_rows = branches.select(
        "branch",
        F.lit(None),
        *(F.lit(HEADERS.get(name, name)) for name in data_columns),
    )
    (
        records.union(header_rows)
        .withColumn("branch", encode_folder_name("branch"))
        .repartition(get_shuffle_partitions(df.sparkSession), "branch")
        .sortWithinPartitions("branch", F.asc_nulls_first("seq"))
        .drop("seq")
        .write.options(partitionOverwriteMode="dynamic", **CSV_OPTIONS)
        .partitionBy("branch")
        .mode("overwrite")
        .csv(f"{output_dir}/{EXPORT_NAME}")
    )
