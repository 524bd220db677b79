"""Regression-adjusted territory scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.models.effects import compute_adjusted_means
from routebook.plans.visits.log import build_visit_history
from routebook.run import DEFAULT_RUN, Run
from routebook.sources.tables import Tables


def adjusted_territory_scores(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN, penalty: float = 10
) -> DataFrame:
    """Compute each territory's share of unserved visits, adjusted for day effects and channel mix.

    Additive territory, day and channel effects are fitted jointly by ridge regression.
    ``adjusted_share`` is the overall share plus the territory's effect. The ``penalty``
    shrinks territories with few visits towards the overall share.
    """
    visit_counts = (
        build_visit_history(Tables(spark, data_dir), run)
        .groupBy("territory", "visit_day", "channel")
        .agg(F.count("*").alias("count"), F.count_if(~F.col("served")).alias("total"))
    )
    return compute_adjusted_means(
        visit_counts, "territory", ["visit_day", "channel"], penalty
    ).select(
        "territory",
        F.col("count").alias("visits"),
        (F.col("total") / F.col("count")).alias("unserved_share"),
        F.col("adjusted_mean").alias("adjusted_share"),
    )
