"""Outcome transitions between a customer's consecutive visits."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.functions.outcomes import OUTCOME_KINDS
from routebook.operators.replay import transitions
from routebook.operators.schedule import with_region
from routebook.plans.history.backfill import past_worksheets
from routebook.run import DEFAULT_RUN, Run
from routebook.sources.tables import Tables


def outcome_transitions(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return visit-to-visit outcome transition counts and probabilities, by the earlier visit's region."""
    tables = Tables(spark, data_dir)
    territory_counts = (
        transitions(past_worksheets(tables, run))
        .groupBy("territory", "from_kind", "to_kind")
        .count()
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("region", "from_kind")
    )
    return (
        with_region(territory_counts, tables.territories)
        .groupBy("region", "from_kind", "to_kind")
        .agg(F.sum("count").alias("transitions"))
        .withColumn("share", F.col("transitions") / outgoing_total)
    )


def long_run_outcome_shares(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute the stationary distribution of visit outcomes for each territory.

    Outcomes are modeled as a Markov chain over the four kinds, weighted by transition counts with
    add-one smoothing. By the Markov chain tree theorem, a kind's stationary probability is proportional
    to its total outgoing weight times the Laplacian minor that excludes that kind. This closed-form
    solution avoids iteration.
    """
    weights = [
        (
            F.count_if((F.col("from_kind") == source) & (F.col("to_kind") == target))
            + 1.0
        ).alias(f"{source}_to_{target}")
        for source in OUTCOME_KINDS
        for target in OUTCOME_KINDS
    ]
    total = reduce(add, map(F.col, OUTCOME_KINDS))
    return (
        transitions(past_worksheets(Tables(spark, data_dir), run))
        .groupBy("territory")
        .agg(F.count("*").alias("transitions"), *weights)
        .withColumns({kind: _stationary_weight(kind) for kind in OUTCOME_KINDS})
        .select(
            "territory",
            "transitions",
            *((F.col(kind) / total).alias(f"{kind}_share") for kind in OUTCOME_KINDS),
        )
    )


def _stationary_weight(kind: str) -> Column:
    others = [other for other in OUTCOME_KINDS if other != kind]
    (a, b, c), (d, e, f), (g, h, i) = (
        [_laplacian_entry(source, target) for target in others] for source in others
    )
    minor = a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
    return minor * reduce(
        add, (F.col(f"{kind}_to_{target}") for target in OUTCOME_KINDS)
    )


def _laplacian_entry(source: str, target: str) -> Column:
    if source != target:
        return -F.col(f"{source}_to_{target}")
    return reduce(
        add,
        (F.col(f"{source}_to_{other}") for other in OUTCOME_KINDS if other != source),
    )
