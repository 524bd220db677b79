"""Ranks and running totals within groups that may be too large for one task.

A plain window sends a whole group to one task. Here the rows are range-partitioned into slices of similar
size, regardless of group boundaries. A window runs within each slice, and the slice's first group is offset
by its total from the preceding slices. The offsets take one row per slice and are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routebook.functions.columns import ColumnOrName, alias_columns
from routebook.operators.keyed import lookup
from routebook.workspace import materialize

_ROWS_PER_WINDOW = 1_000_000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    size: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``size`` rows of each group, numbered from 1 in ``rank_col``.

    No range partitioning is needed: Spark limits each group to ``size`` rows per map task before the
    shuffle, as long as ``size`` is within ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000).
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= size)


def number_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rank_col: str,
    max_group_rows: int,
) -> DataFrame:
    """Number each group's rows from 1, using range partitioning if ``max_group_rows`` exceeds one million."""
    if max_group_rows > _ROWS_PER_WINDOW:
        return with_running_totals(df, keys, order_by, **{rank_col: F.lit(1)})
    return df.withColumn(
        rank_col,
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy(*order_by))
        .cast("bigint"),
    )


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: Column,
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each named measure.

    A constant measure of 1 gives row numbers. Measures must not be null, and ``order_by`` must have no ties.
    """
    sliced = _slice(df, [*keys, *order_by])
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        _compute_slice_totals(sliced, keys, measures)
        .withColumns({name: F.sum(name).over(preceding_slices) for name in measures})
        .dropna(subset=list(measures))
    )
    return _add_totals(sliced, keys, order_by, measures, offsets)


def compute_global_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``with_running_totals``, but treat all rows as one group and also return each measure's grand total."""
    sliced = _slice(df, order_by)
    subtotals = (
        _compute_slice_totals(sliced, [], measures)
        .fillna(0)
        .toArrow()
        .sort_by("_slice")
    )
    sums = {
        name: list(accumulate(subtotals[name].to_pylist(), initial=0))
        for name in measures
    }
    offsets = pa.table(
        {"_slice": subtotals["_slice"]} | {name: sums[name][:-1] for name in measures},
        subtotals.schema,
    )
    running_totals = _add_totals(
        sliced, [], order_by, measures, df.sparkSession.createDataFrame(offsets)
    )
    return running_totals, {name: sums[name][-1] for name in measures}


def _slice(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and add ``_slice`` IDs. Materialize, since Spark resamples the bounds on each evaluation."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )


def _compute_slice_totals(
    sliced: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    return sliced.groupBy(*keys, "_slice").agg(
        *alias_columns({name: F.sum(expr) for name, expr in measures.items()})
    )


def _add_totals(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
    offsets: DataFrame,
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    aliases = {name: f"_carried_{name}" for name in measures}
    window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = sliced.withColumns(
        {name: F.sum(expr).over(window) for name, expr in measures.items()}
    )
    return (
        lookup(
            local_totals, F.broadcast(offsets.withColumnsRenamed(aliases)), slice_keys
        )
        .withColumns(
            {
                name: F.col(name) + F.coalesce(alias, F.lit(0))
                for name, alias in aliases.items()
            }
        )
        .drop("_slice", *aliases.values())
    )
