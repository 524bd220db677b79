"""Parsing and validation of many small CSV files, each with its own header.

Spark's CSV reader applies one header to every file in a scan and does not number records, so it
cannot resolve columns per file or report an error's location to a branch. This module does both
with native expressions that run in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routebook.functions.text import known_text
from routebook.sources.files import get_files_to_parse, matches_layout_path
from routebook.sources.layouts import Field, Layout, merge_layout_fields, parse_value

# A field may start with a quoted section, in which quotes are escaped by doubling. Elsewhere, quotes and
# any CR not followed by LF are literal. All quantifiers are possessive, so matching takes linear time.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = "\ufeff"


def parse_and_validate_records(csv_files: DataFrame, *layouts: Layout) -> DataFrame:
    """Parse the files matching ``layouts`` into typed records, reporting any validation error in ``problem``.

    The files are scanned once. Each record has the columns of all layouts, null if absent from its own layout.

    ``record_no`` starts at 1 after each file's header and skips empty lines. An unusable file
    produces a single row with ``record_no`` 0. The error codes are ``empty_file``,
    ``missing_column``, ``extra_fields`` and ``bad_value``; ``column_name`` and ``raw_value`` identify
    the first invalid column. Null markers and missing trailing fields become null and are not errors.
    """
    headers = {
        field: _header_for_field(field, layouts)
        for field in merge_layout_fields(layouts)
    }
    raw_cols = {field: f"{field.name}_text" for field in headers}
    parsed_records = (
        _split_records(get_files_to_parse(csv_files, *layouts), headers)
        .withColumns(
            {
                raw_col: F.get("fields", F.col("places")[index])
                for index, raw_col in enumerate(raw_cols.values())
            }
        )
        .withColumns(
            {raw_col: unquote(F.col(raw_col)) for raw_col in raw_cols.values()}
        )
        .withColumns({raw_col: known_text(raw_col) for raw_col in raw_cols.values()})
        .withColumns(
            {
                field.name: parse_value(F.col(raw_col), field)
                for field, raw_col in raw_cols.items()
            }
        )
    )

    error = F.when(F.col("record_no") == 0, F.col("file_fault"))
    error = error.when(F.size("fields") > F.col("width"), _error_struct("extra_fields"))
    for field, raw_col in raw_cols.items():
        if field.type != "string":
            parse_failed = F.col(raw_col).isNotNull() & F.col(field.name).isNull()
            error = error.when(
                parse_failed, _error_struct("bad_value", headers[field], F.col(raw_col))
            )
    # The inline() generator blocks predicate pushdown on the error columns, which would repeat all the parsing.
    field_names = (field.name for field in headers)
    return parsed_records.select(
        "file_path", "branch", "record_no", *field_names, F.inline(F.array(error))
    )


def ends_within_quotes(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field, so the record continues on the next line."""
    return line.contains('"') & line.rlike(rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def _header_for_field(field: Field, layouts: Sequence[Layout]) -> Column:
    """Return the header for ``field`` in each file's layout, or null if the layout has no field of that name."""
    matches = (
        (layout, other)
        for layout in layouts
        for other in layout.fields
        if other.name == field.name
    )
    return F.coalesce(
        *(
            F.when(matches_layout_path([layout]), other.header)
            for layout, other in matches
        )
    )


def _split_records(files: DataFrame, headers: Mapping[Field, Column]) -> DataFrame:
    """Explode files into one row per record, with raw ``fields`` and the requested columns' indices in ``places``."""
    text = F.col("file_text")
    text = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    files = files.select(
        "file_path",
        "branch",
        F.regexp_extract_all(text, F.lit(_RECORD), 0).alias("records"),
    )
    files = files.withColumn(
        "header", F.transform(split_fields(F.get("records", 0)), unquote)
    )

    file_error = F.when(F.col("header").isNull(), _error_struct("empty_file"))
    for field, header in headers.items():
        if field.required:
            file_error = file_error.when(
                ~F.array_contains("header", header),
                _error_struct("missing_column", header),
            )
    field_indices = [
        (F.array_position("header", header) - 1).cast("int")
        for header in headers.values()
    ]
    files = files.withColumns(
        {
            "file_fault": file_error,
            "places": F.array(*field_indices),
            "width": F.size("header"),
        }
    )

    valid_file_records = F.when(F.col("file_fault").isNull(), F.col("records"))
    return (
        files.select(
            "*", F.posexplode_outer(valid_file_records).alias("position", "record")
        )
        .where(~F.col("position").eqNullSafe(0))
        .withColumns(
            {
                "record_no": F.coalesce("position", F.lit(0)).cast("bigint"),
                "fields": split_fields(F.col("record")),
            }
        )
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Most records have no quotes and use a faster plain split."""
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _error_struct(
    error_code: str, header: Column | None = None, raw_value: Column | None = None
) -> Column:
    return F.struct(
        F.lit(error_code).alias("problem"),
        F.lit(header).cast("string").alias("column_name"),
        F.lit(raw_value).cast("string").alias("raw_value"),
    )
