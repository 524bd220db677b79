"""Deduplication by key and joins without fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routebook.functions.columns import column


def first_per_key(df: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Keep the row with the lowest ``seq`` per key and add any extra aggregates. Null keys form their own group.

    This uses an aggregation rather than a window, so a hot key is reduced to one row per map task before
    the shuffle, and unused columns are pruned at the scan.
    """
    first_values = [
        F.min_by(column(name), "seq").alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*first_values, *agg_exprs)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key, using null-safe equality.

    Spark broadcasts the lookup table only if it is under the session's broadcast threshold. Above that,
    null-safe join keys give each side its own shuffle, which is the plan shape that adaptive query
    execution (AQE) needs to split a skewed partition.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result by a key joins the inputs in a single shuffle with map-side aggregation.
    """
    unioned, *remaining = dfs
    for df in remaining:
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    return unioned
