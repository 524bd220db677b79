"""Customer lapse (churn) risk prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.functions.columns import alias_columns
from routebook.functions.dates import CYCLE_DAYS, cycle_start, day_of, is_midnight
from routebook.functions.daysets import bit_mask
from routebook.functions.quantities import is_sale
from routebook.functions.slots import SLOT_COLUMNS
from routebook.functions.text import clean_reason
from routebook.models.linear import LinearModel, fit_logistic
from routebook.operators.keyed import union_tables
from routebook.operators.visits import customer_window, get_visit_days
from routebook.run import DEFAULT_RUN, Run
from routebook.sources.tables import Tables
from routebook.workspace import materialize, resolve_output_dir

# Predefined survey reasons that indicate churn, in normalized form.
CHURN_REASONS = ("bought elsewhere", "closed for season", "out of business")


def lapse_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
    fit: bool = True,
) -> DataFrame:
    """Predict the probability that a customer who bought in one cycle buys nothing in the next.

    The last complete cycle is held out: buyers from the preceding cycle are scored, and ``lapsed`` holds
    the observed outcome. A logistic regression is trained on buyers from all cycles before the scored one
    and saved to ``output_dir/lapse_risk_model``. With ``fit=False``, the previously saved model is used.
    """
    examples = materialize(_build_buyer_features(Tables(spark, data_dir), run))
    feature_cols = [
        name
        for name in examples.columns
        if name not in ("customer_id", "cycle", "lapsed")
    ]
    scored_cycle = F.lit(run.cycle(-2).first)

    model_dir = f"{resolve_output_dir(spark, output_dir)}/lapse_risk_model"
    if fit:
        fit_logistic(
            examples.where(F.col("cycle") < scored_cycle), "lapsed", feature_cols
        ).save(spark, model_dir)
    risk = LinearModel.load(spark, model_dir).probability()
    return examples.where(F.col("cycle") == scored_cycle).select(
        "customer_id", "lapsed", risk.alias("risk")
    )


def _build_buyer_features(tables: Tables, run: Run) -> DataFrame:
    """Build one row per customer and cycle with a sale, containing the label and features as of the cycle's end."""
    cycles = _aggregate_cycle_activity(tables, run).where(F.col("sold") != 0)
    last_sale_offset = F.floor(F.log2(F.col("sold") + 0.5)).cast("int")
    sale_days = F.bit_count("sold")
    planned_visits = F.bit_count("planned")
    unserved_mask = F.col("planned").bitwiseAND(F.bitwise_not("served"))

    cycle_window = customer_window("cycle")
    cumulative_window = cycle_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tenure_cycles = (
        F.datediff("cycle", F.min("cycle").over(cumulative_window)) / CYCLE_DAYS + 1
    )
    sale_days_per_cycle = F.sum(sale_days).over(cumulative_window) / tenure_cycles
    inactive_fraction = (CYCLE_DAYS - 1 - last_sale_offset) / CYCLE_DAYS
    features = {
        "log_sale_days": F.log(sale_days),
        "log_usual_sale_days": F.log(sale_days_per_cycle),
        "quiet_share": inactive_fraction,
        "log_sales_overdue": F.log1p(inactive_fraction * sale_days_per_cycle),
        "unscheduled": (planned_visits == 0).cast("int"),
        "unserved_share": F.bit_count(unserved_mask) / (planned_visits + 1),
        "log_unserved_since_sale": F.log1p(
            F.bit_count(unserved_mask.bitwiseAND(-bit_mask(last_sale_offset + 1)))
        ),
        "log_surveys": F.log1p("surveys"),
        "log_parting_reasons": F.log1p("parting_reasons"),
    }
    lapsed = (
        ~F.lead("cycle").over(cycle_window).eqNullSafe(F.date_add("cycle", CYCLE_DAYS))
    )
    return cycles.select(
        "customer_id", "cycle", *alias_columns({"lapsed": lapsed, **features})
    )


def _aggregate_cycle_activity(tables: Tables, run: Run) -> DataFrame:
    """Aggregate survey counts and ``planned``, ``served`` and ``sold`` days per customer and closed cycle.

    Each set of days is a bitmask whose least significant bit is the cycle's first day.
    """
    stops, invoices, surveys, calendar = tables.open(
        "stops", "invoices", "surveys", "route_calendar"
    )
    period = run.closed_cycles
    events = union_tables(
        stops.join(get_visit_days(calendar, period), list(SLOT_COLUMNS)).select(
            "customer_id", F.col("visit_day").alias("day"), F.lit(True).alias("planned")
        ),
        period.rows_of(invoices, "invoice_ts").select(
            "customer_id",
            *alias_columns(
                {
                    "day": day_of("invoice_ts"),
                    "served": is_midnight("invoice_ts"),
                    "sold": is_sale(),
                }
            ),
        ),
        period.rows_of(surveys, "survey_ts").select(
            "customer_id",
            day_of("survey_ts").alias("day"),
            "survey_ts",
            clean_reason("reason").alias("reason"),
        ),
    )
    day_bit = bit_mask(F.datediff("day", "cycle"))
    day_masks = {
        name: F.bit_or(F.when(F.col(name), day_bit).otherwise(0))
        for name in ("planned", "served", "sold")
    }
    return (
        events.where(F.col("customer_id").isNotNull())
        .withColumn("cycle", cycle_start("day", run.history_start))
        .groupBy("customer_id", "cycle")
        .agg(
            *alias_columns(day_masks),
            F.count("survey_ts").alias("surveys"),
            F.count_if(F.col("reason").isin(*CHURN_REASONS)).alias("parting_reasons"),
        )
    )
