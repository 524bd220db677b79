"""Test the generic operators against brute-force results, with work distributed across multiple tasks."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from routebook.functions.slots import WORKDAYS
from routebook.operators.asof import earliest_after, latest_at_or_before
from routebook.operators.components import connected_components
from routebook.operators.keyed import first_per_key, lookup
from routebook.operators.levelling import balance_week
from routebook.operators.ranking import (
    number_in_groups,
    compute_global_running_totals,
    with_running_totals,
)
from routebook.operators.skew import find_hot_keys, salted_lookup
from routebook.workspace import materialize
from tests.support.compare import to_sorted_tuples
from tests.support.tables import CALENDAR_START

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows in which key 7 and the null key each account for a third."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 5000)
    return spark.range(60_000).withColumn("key", key)


def test_first_per_key_preserves_nulls_in_first_row(spark):
    df = spark.createDataFrame(
        [(2, "a", "x"), (1, "a", None), (4, None, "z"), (3, None, "y")],
        ["seq", "key", "v"],
    )
    assert to_sorted_tuples(first_per_key(df, ["key"])) == [
        (None, 3, "y"),
        ("a", 1, None),
    ]


def test_salted_lookup_distributes_hot_keys_and_matches_unsalted_lookup(spark, skewed):
    lookup_df = spark.createDataFrame(
        [(7, "seven"), (None, "none"), (10, "ten")], "key bigint, name string"
    )
    hot_keys = find_hot_keys(skewed, "key", min_rows=5000)
    assert set(hot_keys) == {7, None}

    salted_df = salted_lookup(skewed, lookup_df, "key", hot_keys, spread_by=["id"])
    assert to_sorted_tuples(salted_df) == to_sorted_tuples(
        lookup(skewed, lookup_df, ["key"])
    )
    partition_sizes = Counter(
        salted_df.select(F.spark_partition_id(), "name").toArrow()[0].to_pylist()
    )
    assert max(partition_sizes.values()) < 60_000 / 4


def test_running_totals_match_window_functions(skewed):
    df = skewed.withColumn("amount", F.col("id") % 11 - 3).withColumn(
        "rank_by", F.nullif("amount", F.lit(0))
    )
    order_by = [F.desc_nulls_last("rank_by"), "id"]
    amounts = {"number": F.lit(1), "total": F.col("amount")}

    def compute_with_window(*partition_cols: str) -> list[tuple]:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return to_sorted_tuples(
            df.withColumns(
                {
                    "number": F.row_number().over(window),
                    "total": F.sum("amount").over(window),
                }
            )
        )

    assert to_sorted_tuples(
        with_running_totals(df, ["key"], order_by, **amounts)
    ) == compute_with_window("key")
    global_df, totals = compute_global_running_totals(df, order_by, **amounts)
    assert to_sorted_tuples(global_df) == compute_with_window()
    assert totals == {"number": 60_000, "total": sum(n % 11 - 3 for n in range(60_000))}


@pytest.mark.parametrize("within_days", [1, 6])
def test_as_of_joins_match_brute_force(spark, within_days):
    rng = random.Random(within_days)

    def make_random_rows(count: int) -> list[dict]:
        offsets = [
            timedelta(
                hours=12 * rng.randint(0, 160), microseconds=rng.choice([0, 0, 1])
            )
            for _ in range(count)
        ]
        offsets += [
            timedelta(milliseconds=100 * rng.randint(0, 40)) for _ in range(count // 3)
        ]
        return [
            {
                "seq": seq,
                "key": rng.choice([1, 1, 1, 2, 3]),
                "ts": CALENDAR_START + offset,
            }
            for seq, offset in enumerate(offsets)
        ]

    left_rows = make_random_rows(400)
    event_rows = make_random_rows(150)
    tolerance = timedelta(days=within_days)
    left_df, events_df = (
        spark.createDataFrame(
            pa.Table.from_pylist(rows), "seq bigint, key bigint, ts timestamp_ntz"
        )
        for rows in (left_rows, event_rows)
    )

    for asof_join, select_nearest, is_in_range in [
        (latest_at_or_before, max, lambda delta: -tolerance <= delta <= timedelta(0)),
        (earliest_after, min, lambda delta: timedelta(0) < delta <= tolerance),
    ]:
        expected = []
        for row in left_rows:
            candidates = [
                (e["ts"], e["seq"])
                for e in event_rows
                if e["key"] == row["key"] and is_in_range(e["ts"] - row["ts"])
            ]
            expected.append(
                (row["seq"], select_nearest(candidates)[1] if candidates else None)
            )
        assert (
            to_sorted_tuples(
                asof_join(left_df, events_df, ["key"], within_days).select(
                    "seq", "event.seq"
                )
            )
            == expected
        )


def test_as_of_join_partitions_hot_key_by_second(spark, monkeypatch):
    partition_sizes = []

    def record_partition_sizes(df):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return df

    monkeypatch.setattr(
        "routebook.operators.asof.materialize",
        lambda df: record_partition_sizes(materialize(df)),
    )
    events_df = spark.range(60_000).selectExpr(
        "id AS seq",
        "1 AS key",
        "timestampadd(MILLISECOND, 10 * id, TIMESTAMP_NTZ '2024-01-29 10:00:00') AS ts",
    )
    matched_df = earliest_after(events_df, events_df, ["key"], 6)
    assert matched_df.where("event.seq = seq + 1").count() == 59_999
    assert max(partition_sizes) < 60_000 / 4


def test_row_numbering_is_consistent_for_large_and_small_groups(skewed):
    sliced_df, windowed_df = (
        number_in_groups(skewed, ["key"], ["id"], "number", max_rows)
        for max_rows in (10**9, 1)
    )
    assert sliced_df.dtypes == windowed_df.dtypes and to_sorted_tuples(
        sliced_df
    ) == to_sorted_tuples(windowed_df)


def test_connected_components_handles_long_chains_star_and_self_loop(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1200), 200)
    components = [list(range(300)), shuffled_nodes, list(range(2000, 2100)), [3000]]
    edges = [pair for chain in components[:2] for pair in zip(chain, chain[1:])]
    edges += [(node, 2050) for node in components[2]] + [(3000, 3000)]

    nodes_by_root: dict[int, list[int]] = {}
    for node, root in to_sorted_tuples(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    ):
        nodes_by_root.setdefault(root, []).append(node)
    assert sorted(nodes_by_root.values()) == sorted(map(sorted, components))


def run_level_week(schedules: list[frozenset]) -> tuple[list[set], int]:
    """Apply ``balance_week`` to customers' weekday sets and return the updated sets and the number of moves."""
    schedules_by_mask: dict[int, list[set]] = {}
    for days in schedules:
        schedules_by_mask.setdefault(sum(1 << day for day in days), []).append(
            set(days)
        )
    moves = balance_week(
        {mask: len(group) for mask, group in schedules_by_mask.items()}, WORKDAYS
    )
    for move in moves:
        for days in schedules_by_mask[move.days][move.skip : move.skip + move.size]:
            assert move.source in days and move.target not in days
            days ^= {move.source, move.target}
    return [days for group in schedules_by_mask.values() for days in group], sum(
        move.size for move in moves
    )


def is_balanced(schedules) -> bool:
    calls_per_day = [sum(day in days for days in schedules) for day in WORKDAYS]
    return max(calls_per_day) - min(calls_per_day) <= 1


day_sets = st.frozensets(st.sampled_from(WORKDAYS), min_size=1)


@settings(max_examples=300)
@given(st.lists(day_sets, max_size=60))
def test_balance_week_balances_any_schedule(schedules):
    assert is_balanced(run_level_week(schedules)[0])


@settings(max_examples=60)
@given(st.lists(day_sets, max_size=4))
def test_balance_week_minimizes_moves(schedules):
    plans = product(*(combinations(WORKDAYS, len(days)) for days in schedules))
    costs = (
        sum(len(old - set(new)) for old, new in zip(schedules, plan))
        for plan in plans
        if is_balanced(plan)
    )
    assert run_level_week(schedules)[1] == min(costs)
