"""Balance a week's visits across its weekdays with the fewest moves."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from routebook.shipping import register_module_by_value

register_module_by_value(__name__)


class Move(NamedTuple):
    """A move from ``source`` to ``target`` of ``size`` customers, at offset ``skip`` among those visited on ``days``.

    ``days`` is a bitmask in which bit ``d`` represents weekday ``d``.
    """

    days: int
    skip: int
    size: int
    source: int
    target: int


class _Cohort(NamedTuple):
    """Customers with the same original (``days``) and current (``now``) weekday bitmasks."""

    days: int
    skip: int
    size: int
    now: int


def plan_weekly_moves(day_mask_counts: Column, weekdays: Sequence[int]) -> Column:
    """Compute each week's array of moves from its array of (``days``, ``customers``) structs."""
    return_type = DataType.fromDDL(
        "array<struct<days int, skip bigint, size bigint, source int, target int>>"
    )
    arrow_type = to_arrow_type(return_type)

    def plan_batch(weeks: pa.Array) -> pa.Array:
        counts = (
            {entry["days"]: entry["customers"] for entry in week}
            for week in weeks.to_pylist()
        )
        return pa.array([balance_week(week, weekdays) for week in counts], arrow_type)

    return F.arrow_udf(plan_batch, return_type)(day_mask_counts)


def balance_week(
    counts_by_mask: Mapping[int, int], weekdays: Sequence[int]
) -> list[Move]:
    """Return the fewest moves that make the weekdays' visit counts differ by at most one.

    The busiest days keep the remainder of an even split. Every visit above a day's target must move,
    which gives a lower bound. The bound is achievable because a day above its target has more visits
    than one below it, and so has customers who are not scheduled on the other day.
    """
    cohorts = [
        _Cohort(mask, 0, size, mask) for mask, size in sorted(counts_by_mask.items())
    ]
    visit_counts = {
        day: sum(cohort.size for cohort in cohorts if cohort.days >> day & 1)
        for day in weekdays
    }
    base_count, remainder = divmod(sum(visit_counts.values()), len(weekdays))
    busiest_days = sorted(weekdays, key=visit_counts.get, reverse=True)[:remainder]
    surplus = {
        day: visit_counts[day] - base_count - (day in busiest_days) for day in weekdays
    }

    moves = []
    for source, target in product(weekdays, repeat=2):
        while surplus[source] > 0 > surplus[target]:
            movable = next(
                cohort
                for cohort in cohorts
                if cohort.now >> source & 1 > cohort.now >> target & 1
            )
            size = min(surplus[source], -surplus[target], movable.size)
            moves.append(Move(movable.days, movable.skip, size, source, target))
            surplus[source] -= size
            surplus[target] += size
            cohorts.remove(movable)
            cohorts.append(
                movable._replace(
                    size=size, now=movable.now ^ (1 << source) ^ (1 << target)
                )
            )
            if size < movable.size:
                cohorts.append(
                    movable._replace(skip=movable.skip + size, size=movable.size - size)
                )
    return moves
