"""Reports of worksheet rows that need follow-up or review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import day_of, is_midnight, timestamp_literal
from routebook.functions.outcomes import MISSED
from routebook.functions.text import known_text
from routebook.operators.findings import with_findings
from routebook.operators.keyed import union_tables
from routebook.operators.ranking import top_per_group
from routebook.operators.sales import customer_volumes, filter_sales
from routebook.operators.schedule import with_customer
from routebook.plans.daily.worksheet import build_worksheet_with_evidence
from routebook.run import DEFAULT_RUN, Period, Run
from routebook.sources.tables import Tables
from routebook.workspace import materialize


def follow_up_list(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    calls_per_region: int = 25,
) -> DataFrame:
    """Return the top missed customers to call in each region, ranked by their volume in the previous cycle."""
    tables = Tables(spark, data_dir)
    worksheet = build_worksheet_with_evidence(tables, run, "customer_name")
    missed = worksheet.where(
        (F.col("outcome") == MISSED) & F.col("customer_id").isNotNull()
    )
    volumes = customer_volumes(tables.invoices, run.cycle(-1)).withColumnRenamed(
        "cases", "cycle_cases"
    )
    candidates = missed.join(volumes, "customer_id", "left").fillna(
        {"cycle_cases": 0.0}
    )
    volume_order = [F.desc("cycle_cases"), "customer_id"]
    calls = materialize(
        top_per_group(
            candidates, ["region"], volume_order, calls_per_region, "call_rank"
        )
    )

    # Limit the full-history lookup to the few customers on the call list.
    earlier_sales = filter_sales(tables.invoices).where(
        F.col("invoice_ts") < timestamp_literal(run.expected_day)
    )
    last_sales = (
        with_customer(earlier_sales, calls.select("customer_id"), "inner")
        .groupBy("customer_id")
        .agg(day_of(F.max("invoice_ts")).alias("last_sale_day"))
    )
    return calls.join(last_sales, "customer_id", "left").select(
        "customer_id",
        "region",
        "call_rank",
        "territory",
        "customer_name",
        "cycle_cases",
        "last_sale_day",
    )


def worksheet_rule_audit(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Flag worksheet rows whose outcome depends on an edge case in the rules and may be misleading.

    Returns one row per customer and applicable finding:

    * ``no_net_sale``: marked completed, although the day's invoices net to zero or less.
    * ``timed_invoice``: no sale was matched, because the day's invoice has a non-midnight timestamp.
    * ``future_sale``: counted as served by an invoice dated after the run.
    * ``null_quantity``: the last sale has a null quantity.
    * ``reason_over_sale``: a survey reason overrides a sale.
    * ``ignored_reason``: a reason was given that day, but not on the survey used for the outcome.
    """
    tables = Tables(spark, data_dir)
    audit_period = Period(run.expected_day, run.expected_day)
    timed_invoices = audit_period.rows_of(tables.invoices, "invoice_ts").where(
        ~is_midnight("invoice_ts")
    )
    reasons = audit_period.rows_of(tables.surveys, "survey_ts").where(
        known_text("reason").isNotNull()
    )
    event_counts = (
        union_tables(
            timed_invoices.select("customer_id", "invoice_ts"),
            reasons.select("customer_id", "survey_ts"),
        )
        .groupBy("customer_id")
        .agg(
            F.count("invoice_ts").alias("timed_invoices"),
            F.count("survey_ts").alias("reasons"),
        )
    )

    has_sale = F.col("sale_made") == "Yes"
    has_reason = F.col("evidence.survey.reason").isNotNull()
    rules = {
        "no_net_sale": has_sale & (F.col("net_cases") <= 0),
        "timed_invoice": ~has_sale & (F.col("timed_invoices") > 0),
        "future_sale": ~has_sale
        & (F.col("last_sale_ts") > timestamp_literal(run.time)),
        "null_quantity": ~has_sale
        & F.col("last_sale_ts").isNotNull()
        & F.col("last_sale_cases").isNull(),
        "reason_over_sale": has_sale & has_reason,
        "ignored_reason": ~has_reason & (F.col("reasons") > 0),
    }
    return (
        build_worksheet_with_evidence(tables, run)
        .where(F.col("customer_id").isNotNull())
        .join(event_counts, "customer_id", "left")
        .transform(with_findings, rules)
        .select("customer_id", "finding", "territory", "outcome")
    )
