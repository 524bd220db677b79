"""Aggregate daily outcomes for management reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import days, timestamp_literal
from routebook.functions.outcomes import (
    OUTCOME_KINDS,
    count_outcomes_by_kind,
    classify_outcome,
)
from routebook.functions.quantities import exact_sum
from routebook.operators.evidence import since, verdict_columns
from routebook.plans.daily.worksheet import build_worksheet_with_evidence
from routebook.run import DEFAULT_RUN, Run
from routebook.sources.tables import Tables


def outcome_rollup(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Roll up the day's outcomes and net cases by territory, district and region, with a grand total.

    Columns outside a ``level``'s grouping set are null. Unknown regions and districts are also null.
    """
    worksheet = build_worksheet_with_evidence(Tables(spark, data_dir), run)
    level = (
        F.when(F.grouping("region") == 1, "total")
        .when(F.grouping("district") == 1, "region")
        .when(F.grouping("territory") == 1, "district")
        .otherwise("territory")
    )
    return (
        worksheet.withColumn(
            "kind", classify_outcome(F.col("outcome"), run.lookback_days)
        )
        .rollup("region", "district", "territory")
        .agg(
            level.alias("level"),
            *count_outcomes_by_kind(),
            exact_sum("net_cases").alias("net_cases"),
        )
        .withColumn("missed_share", F.col("missed") / F.col("due"))
        .select(
            "level",
            "region",
            "district",
            "territory",
            "due",
            *OUTCOME_KINDS,
            "missed_share",
            "net_cases",
        )
    )


def lookback_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    lookbacks: Sequence[int] = range(2, 29),
) -> DataFrame:
    """Count the day's outcomes by region for each lookback length.

    Evidence is computed once, for the longest lookback. A shorter lookback has the same last sale,
    or none if that sale is before its cutoff.
    """
    worksheet = build_worksheet_with_evidence(
        Tables(spark, data_dir), replace(run, lookback_days=max(lookbacks))
    )
    expected_day = F.lit(run.expected_day)
    outcome = verdict_columns(expected_day, run.lookback_days)["outcome"]
    return (
        worksheet.withColumn("lookback_days", F.explode(F.lit(list(lookbacks))))
        .withColumn(
            "evidence",
            since(
                timestamp_literal(run.time) - days(F.col("lookback_days")), expected_day
            ),
        )
        .withColumn("kind", classify_outcome(outcome, run.lookback_days))
        .groupBy("lookback_days", "region")
        .agg(*count_outcomes_by_kind())
    )
