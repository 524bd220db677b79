"""Builders for synthetic raw branch files, and pure-Python reference readers for CSV exports and workbooks."""

from __future__ import annotations

import csv
import html
import io
import math
import re
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

from routebook.functions.text import MISSING_MARKERS
from routebook.sources.layouts import Layout
from tests.support.tables import EXPECTED_DAY

SURVEY_REASON_HEADER = "Please select a reason why no sale took place:"

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """Raw cell XML, starting at the attributes, for cell formats that ``workbook`` does not generate."""


def workbook(
    rows: Sequence[Sequence], shared: bool = True, from_1904: bool = False
) -> bytes:
    """Build an XLSX file with the rows in its first tab, stored as ``sheet2.xml``. Tuples become rich text runs."""
    shared_strings = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, datetime):
            value = (
                value - (datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30))
            ) / timedelta(days=1)
        if isinstance(value, int | float):
            return f"><v>{value}</v>"
        if isinstance(value, tuple):
            text = (
                "".join(f"<r><rPr><b/></rPr><t>{escape(run)}</t></r>" for run in value)
                + "<rPh><t>x</t></rPh>"
            )
        else:
            text = f"<t>{escape(value)}</t>"
        shared_strings.append(f"<si>{text}</si>")
        return (
            f't="s"><v>{len(shared_strings) - 1}</v>'
            if shared
            else f't="inlineStr"><is>{text}</is>'
        )

    def render_row(row_number: int, values: Sequence) -> str:
        non_null_cells = [
            (chr(ord("A") + n), value)
            for n, value in enumerate(values)
            if value is not None
        ]
        cells_xml = "".join(
            f'<c r="{column}{row_number}" {render_cell(value)}</c>'
            for column, value in non_null_cells
        )
        return f'<row r="{row_number}">{cells_xml}</row>' if cells_xml else ""

    def render_relationships(*targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="r{n}" Type="{_OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(relationships)}</Relationships>'

    rows_xml = "".join(
        render_row(row_number, values) for row_number, values in enumerate(rows, 1)
    )
    targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            *targets, *[("sharedStrings", "strings.xml")] * shared
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELS_NS}"><workbookPr date1904="{int(from_1904)}"/><sheets>'
            '<sheet name="Now" sheetId="2" r:id="r1"/><sheet name="Old" sheetId="1" r:id="r0"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_valid_branch() -> dict[str, str | bytes]:
    """Return five valid files by name. Customer 1 is served, 2 has a no-sale reason, 3 is missed and 4 is not due."""
    return {
        "Stops_Report.csv": "Customer ID,Territory,Phase,Day Of Week\n3,R1,1,2\n1,R1,1,2\n2,R2,1,2\n4,R1,2,2\n",
        "Invoices_Report.csv": "Customer ID,Date,Total Cases\n1,2024-01-29,5\n",
        "No_Sale_Survey.csv": f"Customer Num,Date Completed,{SURVEY_REASON_HEADER}\n2,1/29/2024,Store Closed\n",
        "config/phases.xlsx": workbook(
            [["Date", "Day Of Week", "Phase"], [EXPECTED_DAY, "Monday", "One"]]
        ),
        "config/region lookup.xlsx": workbook(
            [["Territory", "Region"], ["R1", "North"]]
        ),
    }


def make_file_tables(
    branches: dict[str, dict[str, str | bytes | None]],
) -> dict[str, list[tuple]]:
    """Build the ``csv_files`` and ``workbook_files`` tables for the branches, skipping files set to ``None``."""
    files = [
        (f"{branch}/{name}", content)
        for branch, branch_files in branches.items()
        for name, content in branch_files.items()
    ]
    return {
        "csv_files": [file for file in files if isinstance(file[1], str)],
        "workbook_files": [file for file in files if isinstance(file[1], bytes)],
    }


def write_files(output_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write files to a directory and return its path."""
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(output_dir)


def read_csv_parts(path: Path) -> list[list[list[str]]]:
    """Read the records of each CSV part file in a directory, or of a single file."""
    part_files = [path] if path.is_file() else sorted(path.glob("part-*.csv"))
    return [
        _parse_csv_records(part_file.read_bytes().decode()) for part_file in part_files
    ]


def read_exports(
    files: Iterable[tuple[str, str]], layout: Layout
) -> tuple[list[tuple], list[tuple]]:
    """Parse a layout's files with Python's CSV reader and return the valid records and validation errors."""
    valid_records, errors = [], []
    for path, text in files:
        branch, _, file_name = path.partition("/")
        if file_name != layout.file_name:
            continue
        header, *records = _parse_csv_records(text.removeprefix("\ufeff")) or [None]
        missing_columns = [
            field.header
            for field in layout.fields
            if field.required and field.header not in (header or [])
        ]
        if missing_columns:
            errors.append(
                (
                    path,
                    0,
                    *(
                        ("missing_column", missing_columns[0])
                        if header
                        else ("empty_file", None)
                    ),
                    None,
                )
            )
            continue
        for record_number, record in enumerate(records, 1):
            raw_values = {
                name: text
                for name, text in zip(header, record)
                if text not in MISSING_MARKERS
            }
            parsed_values = {
                f.header: _value(raw_values[f.header], f.type)
                for f in layout.fields
                if f.header in raw_values
            }
            invalid_columns = [
                name for name, value in parsed_values.items() if value is None
            ]
            if len(record) > len(header):
                errors.append((path, record_number, "extra_fields", None, None))
            elif invalid_columns:
                errors.append(
                    (
                        path,
                        record_number,
                        "bad_value",
                        invalid_columns[0],
                        raw_values[invalid_columns[0]],
                    )
                )
            else:
                valid_records.append(
                    (
                        branch,
                        record_number,
                        *(parsed_values.get(field.header) for field in layout.fields),
                    )
                )
    return valid_records, errors


def read_sheet(content: bytes) -> dict[int, dict[str, str | datetime | None]]:
    """Parse a sample workbook's first tab with regexes, keyed by row number and header. Return ``{}`` if corrupt."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {
            name.removeprefix("xl/"): archive.read(name).decode()
            for name in archive.namelist()
        }

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    first_sheet_rel_id = re.search(r'r:id="(\w+)"', parts["workbook.xml"])[1]
    sheet_xml = parts[
        re.search(
            f'Id="{first_sheet_rel_id}"[^>]*Target="([^"]*)"',
            parts["_rels/workbook.xml.rels"],
        )[1]
    ]
    shared_strings = list(
        map(
            extract_text,
            re.findall("<si>(.*?)</si>", parts.get("sharedStrings.xml", ""), re.DOTALL),
        )
    )
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in parts["workbook.xml"]
        else datetime(1899, 12, 30)
    )

    headers, rows = {}, {}
    for column, row_number, attributes, xml in re.findall(
        r'<c r="([A-Z])(\d+)" ([^>]*)>(.*?)</c>', sheet_xml, re.DOTALL
    ):
        value = (
            shared_strings[int(extract_text(xml))]
            if attributes == 't="s"'
            else extract_text(xml)
        )
        if attributes == 's="1"':
            value = epoch + timedelta(seconds=round(float(value) * 86_400))
        if row_number == "1":
            headers[column] = value
        elif value != "":
            row = rows.setdefault(int(row_number), dict.fromkeys(headers.values()))
            row[headers[column]] = None if value in MISSING_MARKERS else value
    return rows


def _parse_csv_records(text: str) -> list[list[str]]:
    csv.field_size_limit(2**30)
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def _value(text: str, data_type: str):
    if data_type == "string":
        return text
    if data_type == "timestamp_ntz":
        digit_pattern = re.sub("[0-9]", "9", text)
        date_format = (
            "%Y-%m-%d" if digit_pattern.startswith("9999-99-99") else "%m/%d/%Y"
        )
        try:
            return datetime.strptime(
                text, date_format + " %H:%M:%S" * digit_pattern.endswith("9 99:99:99")
            )
        except ValueError:
            return None
    integer_part, decimal_point, fraction = text.removeprefix("-").partition(".")
    if not (
        text.isascii()
        and integer_part.isdigit()
        and (not decimal_point or data_type == "double" and fraction.isdigit())
    ):
        return None
    limit = {"int": 2**31, "bigint": 2**63, "double": math.inf}[data_type]
    number = float(text) if data_type == "double" else int(text)
    return number if -limit <= number < limit else None
