"""Filter and deduplicate the stop schedule, and look up territories and regions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.functions.slots import SLOT_COLUMNS, is_valid_slot, is_workday_slot
from routebook.operators.calendar import Slot
from routebook.operators.keyed import first_per_key, lookup
from routebook.operators.skew import Dimension


def stops_in_slot(stops: DataFrame, slot: Slot) -> DataFrame:
    """Return the stops in the given slot, including duplicates."""
    return stops.where(
        (F.col("phase") == slot.phase) & (F.col("day_of_week") == slot.day_of_week)
    )


def deduplicate_slot_stops(stops: DataFrame) -> DataFrame:
    """Keep the first stop per customer and valid slot, with the original row count in ``stop_rows``."""
    valid_stops = stops.where(is_valid_slot())
    return first_per_key(
        valid_stops, ["customer_id", *SLOT_COLUMNS], F.count("*").alias("stop_rows")
    )


def home_stops(stops: DataFrame) -> DataFrame:
    """Return the first stop per non-null customer ID, which determines the customer's territory and channel."""
    return first_per_key(stops.where(F.col("customer_id").isNotNull()), ["customer_id"])


def workday_stops(stops: DataFrame) -> DataFrame:
    """Return the stops that have a territory, a customer ID and a Monday-to-Friday slot."""
    return stops.where(
        F.col("territory").isNotNull()
        & F.col("customer_id").isNotNull()
        & is_workday_slot()
    )


def workday_calls(stops: DataFrame) -> DataFrame:
    """Return a cycle's sales calls: the distinct (territory, slot, customer) combinations among workday stops."""
    return (
        workday_stops(stops)
        .select("territory", *SLOT_COLUMNS, "customer_id")
        .distinct()
    )


def with_territory(
    df: DataFrame, territories: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join all columns of each territory's first lookup row; unmatched territories get nulls.

    Non-key columns present in both tables are suffixed ``_x`` for ``df`` and ``_y`` for the lookup table.
    """
    join_keys = [*scope, "territory"]
    unique_territories = first_per_key(territories, join_keys).drop("seq")
    overlapping_cols = [
        name
        for name in unique_territories.columns
        if name in df.columns and name not in join_keys
    ]
    return lookup(
        df.withColumnsRenamed({name: f"{name}_x" for name in overlapping_cols}),
        unique_territories.withColumnsRenamed(
            {name: f"{name}_y" for name in overlapping_cols}
        ),
        join_keys,
    )


def with_region(df: DataFrame, territories: DataFrame) -> DataFrame:
    """Add or replace ``region`` using the territory lookup table."""
    return with_territory(
        df.drop("region"), territories.select("seq", "territory", "region")
    )


def customer_regions(stops: DataFrame, territories: DataFrame) -> DataFrame:
    """Return the ``region`` of each scheduled customer."""
    return with_region(home_stops(stops), territories).select("customer_id", "region")


def with_customer(df: DataFrame, customers: DataFrame, how: str = "left") -> DataFrame:
    """Join raw export rows to a customer dimension with one row per non-null ``customer_id``."""
    return Dimension(customers, "customer_id").add_to(df, how)
