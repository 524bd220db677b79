"""File names, headers and value formats for a business's five input files."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A mapping from an exact source header to a target column name and type."""

    header: str
    name: str
    type: str = "string"
    required: bool = True


@dataclass(frozen=True)
class Layout:
    """The name, schema and target table of a source file."""

    table: str
    file_name: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        """The target column names."""
        return [field.name for field in self.fields]

    def with_type(self, name: str, data_type: str) -> Layout:
        """Return a copy of this layout with the type of one column overridden."""
        fields = (
            replace(field, type=data_type) if field.name == name else field
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))


STOPS = Layout(
    "stops",
    "Stops_Report.csv",
    (
        Field("Customer ID", "customer_id", "bigint"),
        Field("Territory", "territory"),
        Field("Phase", "phase", "int"),
        Field("Day Of Week", "day_of_week", "int"),
        Field("Customer Name", "customer_name", required=False),
    ),
)
INVOICES = Layout(
    "invoices",
    "Invoices_Report.csv",
    (
        Field("Customer ID", "customer_id", "bigint"),
        Field("Date", "invoice_ts", "timestamp_ntz"),
        Field("Total Cases", "total_cases", "double"),
        Field("Invoice No", "invoice_no", required=False),
    ),
)
SURVEYS = Layout(
    "surveys",
    "No_Sale_Survey.csv",
    (
        Field("Customer Num", "customer_id", "bigint"),
        Field("Date Completed", "survey_ts", "timestamp_ntz"),
        Field("Please select a reason why no sale took place:", "reason"),
    ),
)
CALENDAR = Layout(
    "route_calendar",
    "config/phases.xlsx",
    (
        Field("Date", "calendar_ts", "timestamp_ntz"),
        Field("Day Of Week", "day_name"),
        Field("Phase", "phase_name"),
    ),
)
TERRITORIES = Layout(
    "territories",
    "config/region lookup.xlsx",
    (
        Field("Territory", "territory"),
        Field("Region", "region", required=False),
        Field("Warehouse", "warehouse", required=False),
    ),
)

CSV_LAYOUTS = (STOPS, INVOICES, SURVEYS)
WORKBOOK_LAYOUTS = (CALENDAR, TERRITORIES)

# Strict formats required in branch files. Dates are yyyy-MM-dd or M/d/yyyy, optionally followed by HH:mm:ss.
_INTEGER_PATTERN = r"\A-?\d+\z"
_NUMBER_PATTERN = r"\A-?\d+(\.\d+)?\z"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DATE_PATTERN = (
    rf"\A({_YEAR_PATTERN}-\d\d-\d\d|\d\d?/\d\d?/{_YEAR_PATTERN})( \d\d:\d\d:\d\d)?\z"
)

# Lenient formats found in spreadsheet and database exports.
_LENIENT_INTEGER_PATTERN = r"\A([-+]?\d+)(?:\.0*)?\z"
_LENIENT_NUMBER_PATTERN = r"(?i)\A[-+]?((\d+\.?\d*|\.\d+)(e[-+]?\d+)?|inf(inity)?)\z"
_LENIENT_DAY_PATTERN = rf"{_YEAR_PATTERN}-\d\d?-\d\d?|{_YEAR_PATTERN}/\d\d?/\d\d?|\d\d?/\d\d?/{_YEAR_PATTERN}"
_MINUTES_SECONDS_PATTERN = r":\d\d(:\d\d(\.\d+)?)?"
_LENIENT_DATE_PATTERN = rf"\A({_LENIENT_DAY_PATTERN})([ T]\d\d?{_MINUTES_SECONDS_PATTERN}| (0?[1-9]|1[0-2]){_MINUTES_SECONDS_PATTERN} ?[AP]M)?\z"


def merge_layout_fields(layouts: Sequence[Layout]) -> list[Field]:
    """Return the layouts' fields, deduplicated by name. Fields that share a name must have the same type."""
    return list(
        {field.name: field for layout in layouts for field in layout.fields}.values()
    )


def parse_value(text: Column, field: Field) -> Column:
    """Parse a CSV value, returning null if it is malformed or overflows the field's type.

    The format is validated first because Spark's casts also accept input such as spaces and exponents.
    """
    if field.type == "string":
        return text
    if field.type == "timestamp_ntz":
        normalized_date = F.regexp_replace(text, r"\A(\d+)/(\d+)/(\d+)", "$3-$1-$2")
        return F.when(text.rlike(_DATE_PATTERN), normalized_date.try_cast(field.type))
    if field.type == "double":
        number = text.try_cast(field.type)
        return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(field.type))


def parse_lenient_value(
    text: Column, field: Field, date_format: str | None = None
) -> Column:
    """Parse a value like ``parse_value``, but accept the lenient formats.

    Examples include ``1.0``, ``.5``, ``1e-7``, ``2024-01-29T14:30`` and ``1/29/2024 2:30 PM``. Spaces around
    numbers and dates are trimmed. If given, ``date_format`` overrides the built-in date formats.
    """
    if field.type == "string":
        return text
    text = F.trim(text)
    if field.type == "timestamp_ntz":
        return (
            F.to_timestamp_ntz(text, F.lit(date_format))
            if date_format
            else _parse_lenient_date(F.upper(text))
        )
    if field.type == "double":
        return F.when(text.rlike(_LENIENT_NUMBER_PATTERN), text.try_cast(field.type))
    return F.regexp_extract(text, _LENIENT_INTEGER_PATTERN, 1).try_cast(field.type)


def _parse_lenient_date(text: Column) -> Column:
    normalized_date = F.translate(
        F.regexp_replace(text, r"\A(\d\d?)/(\d\d?)/(\d+)", "$3-$1-$2"), "/", "-"
    )
    base_ts = F.rtrim(normalized_date, F.lit(" APM")).try_cast("timestamp_ntz")
    am_pm_offset = text.endswith("PM").cast("int") - (
        text.endswith("M") & text.contains(" 12:")
    ).cast("int")
    return F.when(
        text.rlike(_LENIENT_DATE_PATTERN),
        base_ts + F.expr("INTERVAL 12 HOURS") * am_pm_offset,
    )
