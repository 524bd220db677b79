"""Parse XLSX workbooks on the executors into validated, typed rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from routebook.functions.text import known_text
from routebook.shipping import register_module_by_value
from routebook.sources.files import extract_branch, get_files_to_parse
from routebook.sources.layouts import Layout, merge_layout_fields
from routebook.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, read_first_sheet

register_module_by_value(__name__)

_ROWS_PER_BATCH = 10_000
_ARROW_TYPES = {"string": pa.string(), "timestamp_ntz": pa.timestamp("us")}


def parse_and_validate_workbooks(files_df: DataFrame, *layouts: Layout) -> DataFrame:
    """Apply ``read_sheet_rows`` to all branch workbooks matching the layouts and add ``branch``."""
    return read_sheet_rows(get_files_to_parse(files_df, *layouts), *layouts).select(
        extract_branch().alias("branch"), "*"
    )


def read_sheet_rows(files_df: DataFrame, *layouts: Layout) -> DataFrame:
    """Read the non-empty data rows of each workbook's first sheet into typed columns.

    Each workbook uses the layout matching its file name, falling back to the first layout.

    ``record_no`` is the row number in the sheet. Empty cells, missing-value markers and text cells in date
    columns become null. An invalid workbook produces a single error row with ``record_no`` 0 and
    ``problem`` set to ``unreadable_file`` or ``missing_column``; the latter also sets ``column_name``.
    """
    fields = merge_layout_fields(layouts)
    schema = pa.schema(
        [
            ("file_path", pa.string()),
            ("record_no", pa.int32()),
            *((field.name, _ARROW_TYPES[field.type]) for field in fields),
            *((name, pa.string()) for name in ("problem", "column_name", "raw_value")),
        ]
    )
    fields_by_file_name = {
        layout.file_name: list(map(astuple, layout.fields)) for layout in layouts
    }
    read_partition = partial(
        _read_workbooks, layouts=fields_by_file_name, schema=schema
    )
    rows_df = files_df.select("file_path", "file_bytes").mapInArrow(
        read_partition, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )
    return rows_df.withColumns(
        {
            field.name: known_text(field.name)
            for field in fields
            if field.type == "string"
        }
    )


def read_sheet_headers(content: Column) -> Column:
    """Return the headers in row 1 of the first sheet, left to right, or null if the workbook cannot be opened."""

    def parse_headers_batch(workbooks: pa.Array) -> pa.Array:
        return pa.array(
            map(_parse_headers, workbooks.to_pylist()), pa.list_(pa.string())
        )

    return F.arrow_udf(parse_headers_batch, "array<string>")(content)


def _parse_headers(content: bytes) -> list[str] | None:
    try:
        return [
            cell.text
            for _, cell in sorted(read_first_sheet(content).get(1, {}).items())
        ]
    except CORRUPT_WORKBOOK_ERRORS:
        return None


def _read_workbooks(
    batches: Iterator[pa.RecordBatch],
    layouts: Mapping[str, Sequence[tuple]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    files = (file.values() for batch in batches for file in batch.to_pylist())
    rows = (
        {"file_path": path, **row}
        for path, content in files
        for row in _parse_workbook_rows(
            content, layouts[max(layouts, key=path.endswith)]
        )
    )
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _parse_workbook_rows(content: bytes, fields: Sequence[tuple]) -> list[dict]:
    """Parse a workbook into rows keyed by field name, or return a single error row if it is invalid."""
    try:
        sheet = read_first_sheet(content)
    except CORRUPT_WORKBOOK_ERRORS:
        return [{"record_no": 0, "problem": "unreadable_file"}]

    # Iterate right to left so that a duplicate header resolves to its first occurrence.
    header_positions = {
        cell.text: column_no
        for column_no, cell in sorted(sheet.pop(1, {}).items(), reverse=True)
    }
    rows = [{"record_no": row_no} for row_no in sheet]
    for header, name, data_type, required in fields:
        if required and header not in header_positions:
            return [
                {"record_no": 0, "problem": "missing_column", "column_name": header}
            ]
        for row, cells in zip(rows, sheet.values()):
            if cell := cells.get(header_positions.get(header)):
                row[name] = cell.text if data_type == "string" else cell.instant
    return rows
