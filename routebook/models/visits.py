"""Visit-level predictions and route-level forecasts.

Each job holds out the last four weeks: it trains on the earlier visits and returns the holdout
set with actuals alongside predictions. With ``fit=False``, a job scores with the model that an
earlier run saved to its ``output_dir``. Predictions use no same-day data, so today's visits are
scored by passing the next workday's run.
"""

from __future__ import annotations

import sys
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.functions.columns import alias_columns
from routebook.functions.dates import CYCLE_DAYS
from routebook.functions.quantities import exact_sum, is_order
from routebook.models.linear import LinearModel, fit_linear, fit_logistic
from routebook.operators.visits import customer_window
from routebook.plans.visits.log import build_visit_history
from routebook.run import DEFAULT_RUN, Run
from routebook.sources.tables import Tables
from routebook.workspace import materialize, resolve_output_dir


def unserved_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
    fit: bool = True,
) -> DataFrame:
    """Predict the probability that each planned visit ends without an invoice, so dispatch can intervene early.

    The model is a logistic regression, saved to ``output_dir/unserved_risk_model``. Its features summarise
    the customer's prior visit outcomes: all-time, recent, and since the last served visit.
    """
    unserved_flag = (~F.col("served")).cast("int")
    prior_visits = _aggregate_prior_visits(F.count("*"))
    prior_unserved = _aggregate_prior_visits(F.sum(unserved_flag))
    visit_no = F.row_number().over(customer_window())
    features = {
        "log_odds_so_far": F.log(
            (prior_unserved + 1) / (prior_visits - prior_unserved + 2)
        ),
        "unserved_of_last_6": _aggregate_prior_visits(F.avg(unserved_flag), 6),
        "last_unserved": _aggregate_prior_visits(F.sum(unserved_flag), 1),
        "last_surveyed": _aggregate_prior_visits(F.count_if("surveyed"), 1),
        "log_streak": F.log1p(
            prior_visits
            - _aggregate_prior_visits(F.max(F.when(F.col("served"), F.col("visit_no"))))
        ),
        "novelty": 1 / (prior_visits + 1),
    }
    dataset = materialize(
        build_visit_history(Tables(spark, data_dir), run)
        .withColumn("visit_no", visit_no)
        .select(
            "visit_day",
            "customer_id",
            (~F.col("served")).alias("unserved"),
            *alias_columns(features),
        )
    )

    model_dir = f"{resolve_output_dir(spark, output_dir)}/unserved_risk_model"
    if fit:
        fit_logistic(
            dataset.where(~_is_held_out(run)), "unserved", list(features)
        ).save(spark, model_dir)
    risk = LinearModel.load(spark, model_dir).probability()
    return dataset.where(_is_held_out(run)).select(
        "visit_day", "customer_id", "unserved", risk.alias("risk")
    )


def expected_cases_model(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    output_dir: str | None = None,
    fit: bool = True,
) -> DataFrame:
    """Predict the cases a customer orders on a successful visit, to value missed visits and suggest orders.

    The linear regression, saved to ``output_dir/expected_cases_model``, is fitted on a log scale to limit the
    influence of mistyped quantities. A customer's own mean gets more weight as its order count grows.
    """
    novelty = 1 / (_aggregate_prior_visits(F.count("*")) + 1)
    prior_mean = _aggregate_prior_visits(F.avg("log_cases"))
    features = {
        "usual": prior_mean,
        "usual_of_last_3": _aggregate_prior_visits(F.avg("log_cases"), 3),
        "novelty": novelty,
        "usual_by_novelty": prior_mean * novelty,
        "first_order": (novelty == 1).cast("int"),
    }
    dataset = materialize(
        build_visit_history(Tables(spark, data_dir), run, with_cases=True)
        .where(is_order("cases"))
        .withColumn("log_cases", F.log1p("cases"))
        .select(
            "visit_day", "customer_id", "cases", "log_cases", *alias_columns(features)
        )
    )

    model_dir = f"{resolve_output_dir(spark, output_dir)}/expected_cases_model"
    if fit:
        fit_linear(dataset.where(~_is_held_out(run)), "log_cases", list(features)).save(
            spark, model_dir
        )
    log_cases = F.greatest(LinearModel.load(spark, model_dir).score(), F.lit(0.0))
    predicted_cases = F.least(F.expm1(log_cases), F.lit(sys.float_info.max))
    return dataset.where(_is_held_out(run)).select(
        "visit_day", "customer_id", "cases", predicted_cases.alias("predicted_cases")
    )


def route_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    run: Run = DEFAULT_RUN,
    half_life_days: float = 42,
) -> DataFrame:
    """Forecast cases per route and workday over a four-week horizon, as of the day before it starts.

    A route's forecast sums typical order size times order probability over its scheduled customers.
    The probability weights visits by exponential decay, so a churned customer's contribution tends to zero.
    """
    is_training = ~_is_held_out(run)
    has_order = F.coalesce(is_order("cases"), F.lit(False))
    weight = F.when(
        is_training,
        F.pow(
            0.5,
            F.datediff(F.lit(_holdout_start_date(run)), "visit_day") / half_life_days,
        ),
    )
    window = Window.partitionBy("customer_id")
    order_probability = F.try_divide(
        F.sum(weight * has_order.cast("int")).over(window), F.sum(weight).over(window)
    )
    typical_order_size = F.expm1(
        F.avg(F.when(is_training & has_order, F.log1p("cases"))).over(window)
    )
    return (
        build_visit_history(Tables(spark, data_dir), run, with_cases=True)
        .withColumn("expected", order_probability * typical_order_size)
        .where(_is_held_out(run) & F.col("territory").isNotNull())
        .groupBy("territory", "visit_day")
        .agg(
            F.count("*").alias("visits"),
            exact_sum("cases").alias("cases"),
            exact_sum("expected").alias("forecast_cases"),
        )
    )


def _holdout_start_date(run: Run) -> date:
    return run.expected_day - timedelta(days=CYCLE_DAYS - 1)


def _is_held_out(run: Run) -> Column:
    return F.col("visit_day") >= F.lit(_holdout_start_date(run))


def _aggregate_prior_visits(agg_expr: Column, last_n: int | None = None) -> Column:
    """Aggregate over all of the customer's prior visits, or only the ``last_n``. Return 0 if there are none."""
    window = customer_window().rowsBetween(
        -last_n if last_n else Window.unboundedPreceding, -1
    )
    return F.coalesce(agg_expr.over(window), F.lit(0))
