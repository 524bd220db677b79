"""Recompute worksheet outcomes under corrected rules that reflect the intended meaning of the inputs."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import day_start, timestamp_literal
from routebook.functions.outcomes import COMPLETED
from routebook.functions.quantities import is_order
from routebook.functions.text import clean_reason
from routebook.operators.worksheet import assess_stops
from routebook.plans.daily.worksheet import build_worksheet_with_evidence
from routebook.run import DEFAULT_RUN, Period, Run
from routebook.sources.tables import Tables


def corrected_outcomes(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the worksheet rows whose outcome would change under corrected rules, with both outcomes.

    This previews the impact of the rules before they are enforced. Invoices and surveys are matched by
    date regardless of time of day, so the lookback window also covers whole days; only positive
    quantities count as sales; records on or after the run date are excluded; a blank survey does not
    mask another survey's reason; and a sale takes precedence over a no-sale reason.
    """
    tables = Tables(spark, data_dir)
    published = build_worksheet_with_evidence(tables, run).select(
        "seq", "customer_id", "territory", F.col("outcome").alias("published_outcome")
    )
    lookback_period = Period(run.cutoff.date(), run.today - timedelta(days=1))
    orders = lookback_period.rows_of(tables.invoices, "invoice_ts").where(is_order())
    survey_period = Period(run.expected_day, run.expected_day)
    surveys_with_reason = survey_period.rows_of(tables.surveys, "survey_ts").where(
        clean_reason("reason").isNotNull()
    )
    reassessed = assess_stops(
        published,
        orders.withColumn("invoice_ts", day_start("invoice_ts")),
        surveys_with_reason.withColumn(
            "survey_ts", timestamp_literal(run.expected_day)
        ),
        tables.territories,
        replace(run, time=datetime.combine(run.today, time())),
    )
    corrected_outcome = F.when(F.col("sale_made") == "Yes", COMPLETED).otherwise(
        F.col("outcome")
    )
    return reassessed.where(corrected_outcome != F.col("published_outcome")).select(
        "customer_id",
        "territory",
        "region",
        "published_outcome",
        corrected_outcome.alias("corrected_outcome"),
    )
