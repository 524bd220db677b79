"""Predicates, aggregation and rounding for case quantities."""

from __future__ import annotations

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from routebook.functions.columns import ColumnOrName, column

_SCALE_FACTOR = 1e6


def nan_to_null(cases: ColumnOrName = "total_cases") -> Column:
    """Replace NaN quantities with null."""
    return F.when(~F.isnan(cases), column(cases))


def is_sale(cases: ColumnOrName = "total_cases") -> Column:
    """Check whether an invoice counts as a sale: any quantity but zero, including returns, null and NaN."""
    return ~column(cases).eqNullSafe(0.0)


def is_order(cases: ColumnOrName = "total_cases") -> Column:
    """Check whether a quantity is positive and finite. NaN is excluded because Spark orders it above infinity."""
    return (column(cases) > 0) & (column(cases) < math.inf)


def exact_sum(cases: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum quantities to six decimal places, per group or ``over`` a window. Null and NaN count as 0.

    Summing doubles depends on row order, and summing decimals allocates an object per row.
    Instead, whole cases and millionths are summed separately as integer values. This is exact
    in any order, uses only primitive types and supports trillions of rows without overflow.
    """
    zero = F.lit(0.0)
    whole = F.rint(F.nanvl(cases, zero))
    millionths = F.rint(F.nanvl(column(cases) - whole, zero) * _SCALE_FACTOR).cast(
        "bigint"
    )
    whole_sum, millionths_sum = (
        F.sum(part) if over is None else F.sum(part).over(over)
        for part in (whole, millionths)
    )
    return F.coalesce(
        (whole_sum * _SCALE_FACTOR + millionths_sum) / _SCALE_FACTOR, zero
    )


def two_decimals(cases: ColumnOrName) -> Column:
    """Round to two decimals, half to even after scaling the double by 100: 0.125 gives 0.12 and 1.015 gives 1.01.

    Adding zero normalizes -0.0 to 0.0.
    """
    return F.rint(column(cases) * 100) / 100 + 0.0


def positive_sale(net_cases: ColumnOrName) -> Column:
    """Return 1 if the net quantity is non-null and nonzero, including net returns; otherwise 0."""
    return F.when(column(net_cases) != 0, 1).otherwise(0)
