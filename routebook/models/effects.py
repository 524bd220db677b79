"""Ridge regression on crossed categorical factors, one of which may have arbitrarily high cardinality."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routebook.operators.keyed import lookup
from routebook.shipping import register_module_by_value
from routebook.workspace import materialize

register_module_by_value(__name__)

_MAX_DENSE_LEVELS = 1000
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 1000


def compute_adjusted_means(
    cells: DataFrame,
    subject_col: str,
    control_cols: Sequence[str],
    penalty: float,
    max_dense_levels: int = _MAX_DENSE_LEVELS,
) -> DataFrame:
    """Return ``count``, ``total`` and ``adjusted_mean`` (overall mean plus fitted effect) per ``subject_col`` level.

    ``cells`` holds the ``count`` and the ``total`` of the observations for each combination of levels.
    The effects of all levels minimize the squared error plus an L2 term weighted by ``penalty``.

    If ``control_cols`` have at most ``max_dense_levels`` levels in total, one pass eliminates the subjects and
    leaves a small dense system. Otherwise, a fully distributed conjugate gradient method solves the same problem.
    """
    cells = materialize(
        cells.select(
            subject_col, _encode_levels(control_cols).alias("levels"), "count", "total"
        )
    )
    mean = cells.agg(F.try_divide(F.sum("total"), F.sum("count"))).first()[0] or 0.0
    cells = cells.withColumn("excess", F.col("total") - F.col("count") * mean)

    levels = [
        row[0]
        for row in cells.select(F.explode("levels"))
        .distinct()
        .take(max_dense_levels + 1)
    ]
    if len(levels) <= max_dense_levels:
        effects = _solve_by_elimination(cells, subject_col, sorted(levels), penalty)
    else:
        effects = _solve_by_conjugate_gradients(
            cells, subject_col, len(control_cols), penalty
        )

    # Given the control effects, each subject's effect is its regularized mean residual.
    effect = F.sum(F.col("excess") - F.col("fitted")) / (F.sum("count") + penalty)
    return (
        _with_fitted(cells, effects, len(control_cols))
        .groupBy(subject_col)
        .agg(
            F.sum("count").alias("count"),
            F.sum("total").alias("total"),
            (effect + mean).alias("adjusted_mean"),
        )
    )


def _encode_levels(factor_cols: Sequence[str]) -> Column:
    """Encode a row's levels as strings prefixed by factor name to avoid collisions. Null is a separate level."""
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), F.col(name).cast("string"))
            for name in factor_cols
        )
    )


def _with_fitted(
    cells: DataFrame, level_values: DataFrame, num_factors: int
) -> DataFrame:
    """Add ``fitted``: the cell's count times the sum of its levels' values, given as (level, value) rows."""
    for i in range(num_factors):
        cells = cells.withColumn(f"level_{i}", F.col("levels")[i])
        cells = lookup(
            cells, level_values.toDF(f"level_{i}", f"value_{i}"), [f"level_{i}"]
        )
    return cells.withColumn(
        "fitted", F.col("count") * sum(F.col(f"value_{i}") for i in range(num_factors))
    )


def _solve_by_elimination(
    cells: DataFrame, subject_col: str, levels: list[str], penalty: float
) -> DataFrame:
    """Solve for the control effects using the Schur complement of the normal equations.

    The subject block of those equations is diagonal, so each subject is eliminated independently using
    a single vector with one entry per control level.
    """
    entries = (
        cells.groupBy(subject_col)
        .agg(F.collect_list(F.struct("levels", "count", "excess")).alias("cells"))
        .select("cells")
        .mapInArrow(
            partial(_build_partial_system, levels=levels, penalty=penalty),
            "position bigint, value double",
        )
        .groupBy("position")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("position")
    )
    system = entries["value"].to_numpy().reshape(len(levels), len(levels) + 1)
    effects = np.linalg.solve(
        system[:, :-1] + penalty * np.eye(len(levels)), system[:, -1]
    )
    return cells.sparkSession.createDataFrame(
        pa.table({"level": pa.array(levels, pa.string()), "value": effects})
    )


def _build_partial_system(
    batches: Iterator[pa.RecordBatch], levels: list[str], penalty: float
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's contribution to the dense system, whose last column is the right-hand side."""
    system = np.zeros((len(levels), len(levels) + 1))
    for batch in batches:
        cells = batch["cells"].flatten()
        subject_indices = pc.list_parent_indices(batch["cells"]).to_numpy()
        counts = cells.field("count").to_numpy().astype(float)
        centered_totals = cells.field("excess").to_numpy()
        level_indices = pc.index_in(
            cells.field("levels").flatten(), pa.array(levels)
        ).to_numpy()
        indices_by_factor = level_indices.reshape(len(cells), -1).T

        subject_sums = np.zeros((len(batch), len(levels) + 1))
        np.add.at(subject_sums, (subject_indices, -1), centered_totals)
        for row_levels in indices_by_factor:
            np.add.at(subject_sums, (subject_indices, row_levels), counts)
            np.add.at(system, (row_levels, -1), centered_totals)
            for column_levels in indices_by_factor:
                np.add.at(system, (row_levels, column_levels), counts)
        system -= (
            subject_sums[:, :-1].T / (np.bincount(subject_indices, counts) + penalty)
        ) @ subject_sums
    yield pa.record_batch({"position": np.arange(system.size), "value": system.ravel()})


def _solve_by_conjugate_gradients(
    cells: DataFrame, subject_col: str, num_controls: int, penalty: float
) -> DataFrame:
    """Solve for all effects by diagonally preconditioned conjugate gradients, with one state row per level."""
    cells = cells.withColumn(
        "levels", F.concat("levels", _encode_levels([subject_col]))
    )
    value, residual, direction, matvec = map(
        F.col, ("value", "residual", "direction", "image")
    )

    def aggregate_by_level(df: DataFrame, *aggregations: Column) -> DataFrame:
        return (
            df.withColumn("level", F.explode("levels"))
            .groupBy("level")
            .agg(*aggregations)
        )

    state = aggregate_by_level(
        cells,
        (F.sum("count") + penalty).alias("diagonal"),
        F.sum("excess").alias("residual"),
    )
    state = state.withColumns({"value": F.lit(0.0), "direction": F.lit(0.0)})
    threshold, previous_error = None, math.inf
    for _ in range(_MAX_ITERATIONS):
        error = state.agg(F.sum(residual * residual / F.col("diagonal"))).first()[0]
        threshold = error * _TOLERANCE**2 if threshold is None else threshold
        if error <= threshold:
            return state.select("level", "value")
        state = state.withColumn(
            "direction",
            residual / F.col("diagonal") + direction * (error / previous_error),
        )
        fitted_cells = _with_fitted(
            cells, state.select("level", "direction"), num_controls + 1
        )
        state = state.join(
            aggregate_by_level(fitted_cells, F.sum("fitted").alias("image")), "level"
        )
        state = materialize(state.withColumn("image", matvec + direction * penalty))
        step_size = error / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "value": value + direction * step_size,
                "residual": residual - matvec * step_size,
            }
        )
        state, previous_error = state.drop("image"), error
    raise RuntimeError(f"the effects did not converge in {_MAX_ITERATIONS} iterations")
