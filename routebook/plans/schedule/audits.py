"""Data quality checks for schedule and region lookup issues that the daily job silently ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.slots import SLOT_COLUMNS, is_valid_slot, is_workday_slot
from routebook.functions.text import loose_code
from routebook.operators.findings import with_findings
from routebook.operators.keyed import first_per_key, lookup
from routebook.operators.schedule import with_customer
from routebook.sources.tables import Tables


def schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag schedule rows that the daily job cannot use, drops, or assigns to conflicting territories.

    Returns one row per stop and applicable finding: ``no_customer``, ``no_territory``, ``bad_slot``,
    ``weekend_slot``, ``repeated_slot`` (an earlier stop has the same customer and slot) and
    ``other_territory`` (the territory differs from the customer's first non-null territory).
    """
    stops = Tables(spark, data_dir).stops
    customer_id = F.col("customer_id")
    territory = F.col("territory")

    # Group all invalid slots together to cap each customer's collected list at 29 entries.
    seq_with_territory = F.when(territory.isNotNull(), F.col("seq"))
    customers = (
        stops.where(customer_id.isNotNull())
        .groupBy(
            "customer_id",
            *(F.when(is_valid_slot(), F.col(name)) for name in SLOT_COLUMNS),
        )
        .agg(
            F.min("seq").alias("slot_seq"),
            F.min(seq_with_territory).alias("placed_seq"),
            F.min_by(territory, seq_with_territory).alias("territory"),
        )
        .groupBy("customer_id")
        .agg(
            F.collect_list("slot_seq").alias("first_in_slot"),
            F.min_by(territory, "placed_seq").alias("first_territory"),
        )
    )
    rules = {
        "no_customer": customer_id.isNull(),
        "no_territory": territory.isNull(),
        "bad_slot": ~is_valid_slot(),
        "weekend_slot": is_valid_slot() & ~is_workday_slot(),
        "repeated_slot": is_valid_slot()
        & ~F.array_contains("first_in_slot", F.col("seq")),
        "other_territory": territory != F.col("first_territory"),
    }
    return with_findings(with_customer(stops, customers), rules).select(
        "seq", "finding", "customer_id", "territory"
    )


def territory_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schedule's territories against the region lookup and suggest corrections for unknown codes.

    ``status`` is, in order of precedence, ``unknown`` (not in the lookup), ``conflicting`` (mapped to
    multiple regions), ``no_region``, ``unused`` or ``ok``. For an unknown code, ``suggestion`` is the
    first lookup code that matches when case and surrounding spaces are ignored.
    """
    tables = Tables(spark, data_dir)
    # Wrap territory and region in structs to make comparisons null-safe.
    territory_key = F.struct("territory").alias("code")
    region_key = F.struct("region")
    lookup_summary = first_per_key(
        tables.territories.select(territory_key, "seq", "region"),
        ["code"],
        F.count("*").alias("lookup_rows"),
        (F.min(region_key) != F.max(region_key)).alias("conflicting"),
    )
    stop_counts = (
        tables.stops.groupBy("territory")
        .agg(F.count("*").alias("stop_rows"))
        .select(territory_key, "stop_rows")
    )
    canonical_codes = (
        tables.territories.where(F.col("territory").isNotNull())
        .groupBy(loose_code("territory").alias("loose_code"))
        .agg(F.min_by("territory", "seq").alias("spelling"))
    )

    is_unknown = F.col("lookup_rows") == 0
    status = (
        F.when(is_unknown, "unknown")
        .when(F.col("conflicting"), "conflicting")
        .when(F.col("region").isNull(), "no_region")
        .when(F.col("stop_rows") == 0, "unused")
        .otherwise("ok")
    )
    territories = (
        stop_counts.join(lookup_summary, "code", "full")
        .fillna({"stop_rows": 0, "lookup_rows": 0})
        .withColumn("territory", F.col("code.territory"))
        .withColumn("loose_code", loose_code("territory"))
    )
    return lookup(territories, canonical_codes, ["loose_code"]).select(
        "territory",
        status.alias("status"),
        "stop_rows",
        "lookup_rows",
        "region",
        F.when(is_unknown, F.col("spelling")).alias("suggestion"),
    )
