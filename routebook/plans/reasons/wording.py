"""Frequency breakdown and spelling correction of normalized survey reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import day_of
from routebook.functions.text import clean_reason
from routebook.operators.keyed import lookup
from routebook.operators.ranking import top_per_group
from routebook.operators.schedule import customer_regions, with_customer
from routebook.sources.tables import Tables
from routebook.workspace import materialize

# A reason is common if it accounts for at least 1/N of all responses, so at most N reasons are common.
_COMMON_SHARE_DENOMINATOR = 100


def reason_breakdown(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Return the most common no-sale reasons in each region.

    A mention is a distinct combination of customer, date and normalized reason, so duplicate submissions
    count once. ``share`` is relative to all of the region's mentions, not just those of the top reasons.
    """
    surveys, stops, territories = Tables(spark, data_dir).open(
        "surveys", "stops", "territories"
    )
    valid_surveys = surveys.where(
        F.col("customer_id").isNotNull() & F.col("survey_ts").isNotNull()
    )
    reason_counts = materialize(
        with_customer(valid_surveys, customer_regions(stops, territories))
        .groupBy("region", clean_reason("reason").alias("reason"), "customer_id")
        .agg(F.count_distinct(day_of("survey_ts")).alias("mentions"))
        .groupBy("region", "reason")
        .agg(F.sum("mentions").alias("mentions"), F.count("*").alias("customers"))
    ).where(F.col("reason").isNotNull())
    top_reasons = top_per_group(
        reason_counts, ["region"], [F.desc("mentions"), "reason"], top, "reason_rank"
    )
    region_totals = reason_counts.groupBy("region").agg(
        F.sum("mentions").alias("total")
    )
    return (
        lookup(top_reasons, region_totals, ["region"])
        .withColumn("share", F.col("mentions") / F.col("total"))
        .select("region", "reason", "reason_rank", "mentions", "customers", "share")
    )


def reason_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each normalized survey reason to its common spelling, if there is a close match."""
    return build_spelling_map(Tables(spark, data_dir).surveys)


def build_spelling_map(surveys: DataFrame, max_distance: int = 2) -> DataFrame:
    """Match each distinct normalized ``reason`` to the nearest ``common_reason`` within ``max_distance`` edits.

    Ties are broken by highest frequency, then lexicographically. There are at most 100 common reasons,
    so they are broadcast, and each reason is compared only with those of similar length.
    """
    reason_counts = materialize(
        surveys.groupBy("reason")
        .count()
        .groupBy(clean_reason("reason").alias("reason"))
        .agg(F.sum("count").alias("surveys"))
    ).where(F.col("reason").isNotNull())
    total_responses = reason_counts.select(F.sum("surveys")).scalar()

    length = F.length("reason")
    common_reasons = reason_counts.where(
        F.col("surveys") * _COMMON_SHARE_DENOMINATOR >= total_responses
    ).select(
        F.col("reason").alias("common_reason"),
        (-F.col("surveys")).alias("rarity"),
        F.explode(F.sequence(length - max_distance, length + max_distance)).alias(
            "length"
        ),
    )
    match = F.when(
        F.col("distance") >= 0, F.struct("distance", "rarity", "common_reason")
    )
    return (
        reason_counts.join(
            F.broadcast(common_reasons), length == F.col("length"), "left"
        )
        .withColumn("distance", F.levenshtein("reason", "common_reason", max_distance))
        .groupBy("reason", "surveys")
        .agg(F.min(match).alias("best"))
        .select("reason", "surveys", "best.common_reason", "best.distance")
    )
