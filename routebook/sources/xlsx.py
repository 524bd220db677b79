"""Parse the cells on the first sheet of an XLSX workbook. Runs inside Spark tasks."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from datetime import datetime, timedelta
from typing import NamedTuple
from xml.etree import ElementTree

from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

# Exceptions that opening a truncated, encrypted or corrupt file can raise.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_SECONDS_PER_DAY = 86_400
_MAX_ROWS = 1_048_576


class Cell(NamedTuple):
    """A non-empty cell's text and, for numeric and date cells, its value as a datetime."""

    text: str
    instant: datetime | None = None


def read_first_sheet(content: bytes) -> dict[int, dict[int, Cell]]:
    """Return the non-empty cells of the first sheet in tab order, keyed by row and column number."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_path))
        parts = _read_relationships(archive, workbook_path)
        sheet_attrs = {
            name.rpartition("}")[2]: value
            for name, value in workbook.findall(".//{*}sheet")[0].items()
        }
        sheet = ElementTree.fromstring(archive.read(parts[sheet_attrs["id"]]))
        string_items = (
            ElementTree.fromstring(archive.read(parts["sharedStrings"]))
            if "sharedStrings" in parts
            else []
        )

    namespace = sheet.tag.removesuffix("worksheet")
    shared_strings = [_parse_rich_text(item, namespace) for item in string_items]
    uses_1904_epoch = any(
        option.get("date1904") in ("1", "true")
        for option in workbook.findall("{*}workbookPr")
    )

    rows: dict[int, dict[int, Cell]] = {}
    row_no = 0
    for row in sheet.iter(f"{namespace}row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        if not 1 <= row_no <= _MAX_ROWS:
            raise ValueError(f"a sheet has no row {row_no}")
        for element in row.findall(f"{namespace}c"):
            column_no = _parse_column_number(element.get("r", "")) or column_no + 1
            cell = _parse_cell(element, namespace, shared_strings, uses_1904_epoch)
            if cell.text:
                rows.setdefault(row_no, {})[column_no] = cell
    return rows


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths of the parts that ``part`` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        paths[relationship.attrib["Id"]] = paths[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return paths


def _parse_column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference such as ``AB12``, or 0 for an empty reference."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell(
    element: ElementTree.Element,
    namespace: str,
    shared_strings: list[str],
    uses_1904_epoch: bool,
) -> Cell:
    cell_type = element.get("t", "n")
    value = element.findtext(f"{namespace}v", "")
    if cell_type == "inlineStr":
        return Cell(
            "".join(
                _parse_rich_text(item, namespace)
                for item in element.findall(f"{namespace}is")
            )
        )
    if not value:
        return Cell("")
    if cell_type == "s":
        return Cell(shared_strings[int(value)])
    if cell_type == "b":
        return Cell("FALSE" if value == "0" else "TRUE")
    return Cell(
        value,
        (
            _parse_datetime(cell_type, value, uses_1904_epoch)
            if cell_type in ("n", "d")
            else None
        ),
    )


def _parse_rich_text(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic hints."""
    runs = [item, *item.findall(f"{namespace}r")]
    text = "".join(run.findtext(f"{namespace}t", "") for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_datetime(
    cell_type: str, value: str, uses_1904_epoch: bool
) -> datetime | None:
    """Parse an ISO date or Excel serial date to the nearest second, returning ``None`` if it is invalid."""
    try:
        if cell_type == "d":
            parsed = datetime.fromisoformat(value).replace(tzinfo=None)
            return (parsed + timedelta(milliseconds=500)).replace(microsecond=0)
        serial = float(value)
        # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = (
            datetime(1904, 1, 1)
            if uses_1904_epoch
            else datetime(1899, 12, 31 if 0 < serial < 60 else 30)
        )
        return epoch + timedelta(seconds=round(serial * _SECONDS_PER_DAY))
    except (ValueError, OverflowError):
        return None
