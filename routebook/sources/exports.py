"""Readers that load a single business's exports, of any size, directly from its files.

Unlike the branch loaders, these readers keep columns that are not in the layout, and fail on a
malformed record instead of quarantining it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.columns import column
from routebook.functions.text import known_text
from routebook.schemas import InputError
from routebook.sources.csv_lines import read_records
from routebook.sources.csv_records import split_fields, unquote
from routebook.sources.layouts import Field, Layout, parse_lenient_value
from routebook.sources.workbooks import read_sheet_headers, read_sheet_rows
from routebook.workspace import materialize


def read_csv_export(
    spark: SparkSession, path: str, layout: Layout, date_format: str | None = None
) -> DataFrame:
    """Read a CSV file, or a directory of part files sharing one header, into typed columns.

    ``seq`` records the source order, and large files are read in parallel. Values may use any format that
    ``parse_lenient_value`` accepts. A record with too many fields or an unparseable value fails the job
    that reads it.

    Raises:
        InputError: A required header is missing.
    """
    headers, records = read_records(spark, path)
    layout = _layout_from_headers(layout, headers)
    # The explode blocks predicate pushdown, which would otherwise parse every record again.
    split_df = records.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("record"))))
    )
    field_count_error = _raise_error(
        f"{layout.file_name} has too many fields in ", F.col("record")
    )
    validated_df = split_df.where(
        F.when(F.size("fields") > len(headers), field_count_error).otherwise(True)
    )

    raw_names = {field: f"text_{index}" for index, field in enumerate(layout.fields)}
    raw_cols = {
        name: unquote(F.get("fields", headers.index(field.header)))
        for field, name in raw_names.items()
    }
    typed_cols = [
        _parse_value_or_raise(known_text(name), layout, field, date_format)
        for field, name in raw_names.items()
    ]
    return validated_df.withColumns(raw_cols).select(
        "seq", F.inline(F.array(F.struct(*typed_cols)))
    )


def read_workbook_export(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a workbook's first sheet into typed columns, with the row number as ``seq``.

    Raises:
        InputError: The workbook cannot be opened, or a required header is missing.
    """
    files_df = spark.read.format("binaryFile").load(path)
    files_df = files_df.select(
        F.col("path").alias("file_path"), F.col("content").alias("file_bytes")
    )
    header_row = files_df.select(read_sheet_headers(F.col("file_bytes"))).first()
    if header_row is None or header_row[0] is None:
        raise InputError(f"{path} cannot be opened as a workbook")
    layout = _layout_from_headers(layout, header_row[0])
    rows_df = read_sheet_rows(files_df, layout).select(
        F.col("record_no").alias("seq"), *map(column, layout.names)
    )
    return materialize(rows_df)


def _layout_from_headers(layout: Layout, headers: list[str]) -> Layout:
    """Build a layout from a file's headers, preserving their order. Unknown headers become string columns."""
    for field in layout.fields:
        if field.required and field.header not in headers:
            raise InputError(
                f"{layout.file_name} lacks the required column {field.header!r}"
            )
    required_fields = {field.header: field for field in layout.fields if field.required}
    fields = (
        required_fields.get(header, Field(header, header, required=False))
        for header in dict.fromkeys(headers)
    )
    return replace(layout, fields=tuple(fields))


def _parse_value_or_raise(
    text: Column, layout: Layout, field: Field, date_format: str | None
) -> Column:
    parse_error = _raise_error(
        f"{layout.file_name} has an unreadable {field.header}: ", text
    )
    return F.when(
        text.isNotNull(),
        F.coalesce(parse_lenient_value(text, field, date_format), parse_error),
    ).alias(field.name)


def _raise_error(message: str, detail: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), detail))
