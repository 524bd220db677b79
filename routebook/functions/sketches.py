"""Approximate distinct counts using bounded-size HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from routebook.functions.columns import ColumnOrName, column

# A sketch has 2**14 registers, which gives a standard error of 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate values of any type into a sketch, ignoring nulls."""
    value = column(value)
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _LOG_REGISTERS
    )


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Estimate the number of distinct values in a sketch.

    Merging the sketch with itself makes the estimate independent of row order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
