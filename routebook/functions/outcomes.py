"""Outcome rules for planned visits, and the four outcome kinds used in aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Worksheet labels. `days` is the length of the lookback window.
COMPLETED = "Completed"
RECENT = "Service Completed In Last {days} Days"
NON_BUY = "{days} Day Non Buy"
MISSED = "Missed Stop"
NO_SALE = "No Sale Last {days} Days"

OUTCOME_KINDS = ("completed", "recent", "missed", "explained")


def service_status(
    is_invoiced: Column, last_sale: Column, lookback_days: int
) -> Column:
    """Derive the status from invoices only. Any same-day invoice completes a stop, even one for zero cases.

    ``last_sale`` is a struct with the ``cases`` of the latest sale in the lookback window, or null.
    """
    return (
        F.when(is_invoiced, COMPLETED)
        .when(last_sale["cases"].isNotNull(), RECENT.format(days=lookback_days))
        .otherwise(NON_BUY.format(days=lookback_days))
    )


def outcome(
    is_invoiced: Column, last_sale: Column, reason: Column, lookback_days: int
) -> Column:
    """Derive the final outcome. A survey reason always takes precedence, even over a sale.

    A recent sale with a null quantity is treated as completed.
    """
    last_sale_outcome = (
        F.when(last_sale.isNull(), MISSED)
        .when(last_sale["cases"].isNull(), COMPLETED)
        .otherwise(RECENT.format(days=lookback_days))
    )
    return F.coalesce(
        reason, F.when(is_invoiced, COMPLETED).otherwise(last_sale_outcome)
    )


def classify_outcome(label: Column, lookback_days: int) -> Column:
    """Map an outcome label to one of ``OUTCOME_KINDS``. Unrecognized labels are classified as ``explained``."""
    return (
        F.when(label == COMPLETED, "completed")
        .when(label == RECENT.format(days=lookback_days), "recent")
        .when(label == MISSED, "missed")
        .otherwise("explained")
    )


def count_outcomes_by_kind() -> list[Column]:
    """Return aggregate expressions for the total count (``due``) and its breakdown by the ``kind`` column."""
    return [
        F.count("*").alias("due"),
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in OUTCOME_KINDS),
    ]
