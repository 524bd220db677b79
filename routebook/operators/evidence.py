"""Derive the outcome of a customer's visit from invoices and surveys.

The daily worksheet, its historical replay and its streaming version share these steps:
union invoices and surveys into events, aggregate each customer's events into one ``evidence`` struct,
and derive the worksheet columns from that struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routebook.functions.columns import alias_columns
from routebook.functions.dates import day_start, timestamp_literal
from routebook.functions.outcomes import outcome, service_status
from routebook.functions.quantities import (
    exact_sum,
    is_sale,
    nan_to_null,
    positive_sale,
    two_decimals,
)
from routebook.functions.text import known_text
from routebook.operators.keyed import union_tables
from routebook.operators.sales import recent_invoices, recent_surveys
from routebook.run import Run


def union_events(
    invoices: DataFrame, surveys: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Union invoices and surveys, converting NaN and missing-value markers to null."""
    keys = [*scope_cols, "customer_id"]
    return union_tables(
        invoices.select(
            *keys,
            "invoice_ts",
            F.col("seq").alias("invoice_seq"),
            nan_to_null().alias("cases"),
        ),
        surveys.select(
            *keys,
            "survey_ts",
            F.col("seq").alias("survey_seq"),
            known_text("reason").alias("reason"),
        ),
    )


def get_run_events(
    invoices: DataFrame, surveys: DataFrame, run: Run, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the events for one run: its recent invoices and the surveys from its expected day."""
    day_surveys = recent_surveys(surveys, run).where(
        F.col("survey_ts") == timestamp_literal(run.expected_day)
    )
    return union_events(recent_invoices(invoices, run), day_surveys, scope_cols)


def aggregate_evidence(expected_day: Column) -> Column:
    """Aggregate one customer's events into a fixed-size struct. Fields with no matching events are null.

    ``day_cases`` sums the invoices timestamped exactly at the expected day's midnight. ``last_sale`` is the
    latest invoice with a non-zero quantity. ``survey`` is the first survey, even if its reason is blank
    and a later one's is not.
    """
    is_on_expected_day = F.col("invoice_ts") == day_start(expected_day)
    sale = F.struct(
        F.col("invoice_ts").alias("ts"), F.col("invoice_seq").alias("seq"), "cases"
    )
    survey = F.struct(F.col("survey_seq").alias("seq"), "reason")
    return evidence_struct(
        F.when(
            F.bool_or(is_on_expected_day),
            exact_sum(F.when(is_on_expected_day, F.col("cases"))),
        ),
        F.max(F.when(F.col("invoice_ts").isNotNull() & is_sale("cases"), sale)),
        F.min(F.when(F.col("survey_ts").isNotNull(), survey)),
    )


def merge_evidence() -> Column:
    """Merge a customer's partial ``evidence`` aggregates into one."""
    day_cases = F.col("evidence.day_cases")
    total_cases = F.when(F.count(day_cases) > 0, exact_sum(day_cases))
    return evidence_struct(
        total_cases, F.max("evidence.last_sale"), F.min("evidence.survey")
    )


def evidence_struct(day_cases: Column, last_sale: Column, survey: Column) -> Column:
    """Build the ``evidence`` struct from its three fields."""
    return F.struct(
        *alias_columns(
            {"day_cases": day_cases, "last_sale": last_sale, "survey": survey}
        )
    ).alias("evidence")


def since(cutoff: Column, expected_day: Column) -> Column:
    """Restrict the ``evidence`` column to events at or after ``cutoff``."""
    is_day_in_range = day_start(expected_day) >= cutoff
    return evidence_struct(
        F.when(is_day_in_range, F.col("evidence.day_cases")),
        F.when(F.col("evidence.last_sale.ts") >= cutoff, F.col("evidence.last_sale")),
        F.when(is_day_in_range, F.col("evidence.survey")),
    )


def verdict_columns(expected_day: Column, lookback_days: int) -> dict[str, Column]:
    """Derive the worksheet's computed columns, in output order, from ``customer_id`` and ``evidence``.

    Invoices with a null customer ID can complete a stop with a null customer ID, but their quantities
    are not attributed to it.
    """
    has_customer = F.col("customer_id").isNotNull()
    is_invoiced = F.col("evidence.day_cases").isNotNull()
    net_cases = F.when(has_customer, two_decimals(F.col("evidence.day_cases")))
    last_sale = F.when(has_customer, F.col("evidence.last_sale"))
    return {
        "expected_day": expected_day,
        "invoice_on_expected_day": F.when(is_invoiced, expected_day),
        "sale_made": F.when(is_invoiced, "Yes").otherwise("No"),
        "net_cases": net_cases,
        "positive_sale": positive_sale(net_cases),
        "last_sale_ts": last_sale["ts"],
        "last_sale_cases": last_sale["cases"],
        "service_status": service_status(is_invoiced, last_sale, lookback_days),
        "outcome": outcome(
            is_invoiced, last_sale, F.col("evidence.survey.reason"), lookback_days
        ),
    }
