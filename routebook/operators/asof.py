"""As-of joins with a tolerance: match each row to the nearest preceding or following event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routebook.functions.dates import day_of, days, hour_start
from routebook.operators.keyed import lookup, union_tables
from routebook.workspace import materialize


def latest_at_or_before(
    df: DataFrame, events: DataFrame, keys: Sequence[str], within_days: int
) -> DataFrame:
    """Add ``event``: the latest event for the row's key at or before its ``ts``, at most ``within_days`` earlier.

    ``events`` must have non-null join keys, ``ts`` and ``seq``. Ties are broken by the highest ``seq``. The added
    struct holds the event's non-key columns, and is null if no event matches.
    """
    return _asof_join(df, events, keys, within_days, forward=False)


def earliest_after(
    df: DataFrame, events: DataFrame, keys: Sequence[str], within_days: int
) -> DataFrame:
    """Add ``event``: the earliest event for the row's key strictly after its ``ts``, at most ``within_days`` later.

    Ties are broken by the lowest ``seq``.
    """
    return _asof_join(df, events, keys, within_days, forward=True)


def _asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    within_days: int,
    forward: bool,
) -> DataFrame:
    """Match rows to events with sorted windows, avoiding the fan-out of a range join.

    Both sides are deduplicated to distinct timestamps per key, which are sorted within each second. Seconds are
    then sorted within buckets of ``within_days`` days, so every sort is bounded by a time range, regardless of
    key skew. A row's tolerance spans two buckets, so its second probes both and keeps the nearer match.
    """
    nearest, nearest_by, sort_order = (
        (F.min, F.min_by, F.desc) if forward else (F.max, F.max_by, F.asc)
    )
    payload_cols = [
        nearest_by(name, "seq").alias(name)
        for name in events.columns
        if name not in (*keys, "ts", "seq")
    ]
    event = F.when(
        nearest("seq").isNotNull(),
        F.struct("ts", nearest("seq").alias("seq"), *payload_cols),
    )
    second_start = hour_start("ts") + F.expr("INTERVAL 1 SECOND") * (
        F.minute("ts") * 60 + F.second("ts")
    )

    def last_event(bucket_col: str, sort_col: str, end: int) -> Column:
        window = (
            Window.partitionBy(*keys, bucket_col)
            .orderBy(sort_order(sort_col))
            .rowsBetween(Window.unboundedPreceding, end)
        )
        return F.last("event", ignorenulls=True).over(window)

    timestamps = materialize(
        union_tables(df.select(*keys, "ts"), events)
        .groupBy(*keys, "ts")
        .agg(event.alias("event"), F.bool_or(F.col("seq").isNull()).alias("asked"))
        .withColumn("second", second_start)
        .withColumn(
            "close", last_event("second", "ts", -1 if forward else Window.currentRow)
        )
    )

    bucket = F.floor(F.unix_date(day_of("second")) / within_days)
    adjacent_bucket = bucket + (1 if forward else -1)
    buckets = F.when(F.col("asked"), F.array(bucket, adjacent_bucket)).otherwise(
        F.array(bucket)
    )
    cross_second_matches = (
        timestamps.groupBy(*keys, "second")
        .agg(nearest("event").alias("event"), F.bool_or("asked").alias("asked"))
        .withColumn("stretch", F.explode(buckets))
        .withColumn("further", last_event("stretch", "second", -1))
        .where("asked")
        .groupBy(*keys, "second")
        .agg(nearest("further").alias("further"))
    )
    matches = (
        timestamps.where("asked")
        .join(cross_second_matches, [*keys, "second"])
        .select(*keys, "ts", F.coalesce("close", "further").alias("event"))
        .where(F.abs(F.col("event.ts") - F.col("ts")) <= days(within_days))
    )
    return lookup(df, matches, [*keys, "ts"])
