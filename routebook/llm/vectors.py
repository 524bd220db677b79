"""What the operators on embeddings share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routebook.llm.arrays import RaggedArray
from routebook.llm.frames import compute_arrow_columns, id_column
from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

_SLICE_VALUES = 2**18


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """One row per non-null ``vec_id``: the least ``embedding`` of its rows that has a direction, and its ``digest``.

    A vector has none if it is null, empty or zero, or has a null or non-finite component. Equal vectors
    have the same digest, which has 128 bits.
    """
    vector = F.col("embedding")
    # NaN counts as larger than infinity.
    largest = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_direction = (
        (largest > 0) & (largest < float("inf")) & ~F.exists(vector, F.isnull)
    )
    usable = vectors.select(id_column("vec_id"), vector).where(
        F.col("vec_id").isNotNull() & has_direction
    )
    return (
        usable.groupBy("vec_id")
        .agg(F.min(vector).alias("embedding"))
        .withColumn("digest", _digest(vector))
    )


def _digest(vector: Column) -> Column:
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), vector)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*halves))


def cosine(one: str, other: str) -> Column:
    """The cosine of two columns of usable vectors, in double precision."""
    return compute_arrow_columns(
        _compute_cosine_similarities,
        [F.col(one), F.col(other)],
        "cosine double",
        _SLICE_VALUES,
    )["cosine"]


def _compute_cosine_similarities(batch: pa.RecordBatch) -> list[pa.Array]:
    dimensions = max(
        column.value_lengths().to_numpy().max() for column in batch.columns
    )
    one, other = (normalize_vectors(column, dimensions) for column in batch.columns)
    return [pa.array((one * other).sum(axis=1))]


def normalize_vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    """Usable vectors scaled to length 1 in double precision. Shorter ones are filled up with zeros."""
    vectors = RaggedArray.of_lists(column)
    rows = np.zeros((len(vectors), max(dimensions, vectors.lengths.max(initial=0))))
    rows[np.arange(rows.shape[1]) < vectors.lengths[:, None]] = vectors.values
    # Scaling by a power of two is exact, and keeps the squares of extreme values finite.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True))[:, :dimensions]


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """A matrix as a binary column with one value per row."""
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).binary()
