"""Input table schemas and required-column validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# `seq` is a row's unique position in its export. It defines row order and is the tiebreaker everywhere.
EXPORT_SCHEMAS = {
    "stops": (
        "seq bigint, customer_id bigint, territory string, phase int, day_of_week int, stop_no int, "
        "customer_name string, channel string, notes string"
    ),
    "invoices": (
        "seq bigint, customer_id bigint, invoice_ts timestamp_ntz, total_cases double, "
        "invoice_no bigint, received_ts timestamp_ntz"
    ),
    "surveys": (
        "seq bigint, customer_id bigint, survey_ts timestamp_ntz, reason string, received_ts timestamp_ntz"
    ),
    "route_calendar": "seq bigint, calendar_ts timestamp_ntz, day_name string, phase_name string",
    "territories": "seq bigint, territory string, region string, district string",
}

# Raw branch files, one row per file. `file_path` has the form BRANCH/NAME.
FILE_SCHEMAS = {
    "csv_files": "file_path string, file_text string",
    "workbook_files": "file_path string, file_bytes binary",
}

# `survey_senders` maps each survey's `seq` to the territory whose device submitted it.
SCHEMAS = (
    EXPORT_SCHEMAS
    | FILE_SCHEMAS
    | {"survey_senders": "survey_seq bigint, territory string"}
)

# Event-time column for each of the two exports that grow daily.
TIMESTAMP_COLUMNS = {"invoices": "invoice_ts", "surveys": "survey_ts"}

# Maps each event-time column to the derived partition column used by date-partitioned tables.
DAY_COLUMNS = {"invoice_ts": "invoice_day", "survey_ts": "survey_day"}

# Columns required to build the daily worksheet.
WORKSHEET_COLUMNS = {
    "stops": ("seq", "customer_id", "territory", "phase", "day_of_week"),
    "invoices": ("seq", "customer_id", "invoice_ts", "total_cases"),
    "surveys": ("seq", "customer_id", "survey_ts", "reason"),
    "route_calendar": ("seq", "calendar_ts", "day_name", "phase_name"),
    "territories": ("seq", "territory"),
}


class InputError(ValueError):
    """Raised when invalid input would make results unreliable, failing the job before it writes output."""


def require_columns(table_name: str, df: DataFrame, required: Iterable[str]) -> None:
    """Raise an ``InputError`` naming the table and all missing columns if any required column is absent."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise InputError(
            f"{table_name} lacks the required column {', '.join(map(repr, missing))}"
        )
