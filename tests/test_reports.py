"""Test reports that have no reference SQL against brute-force results or their guaranteed bounds."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from routebook.functions.outcomes import OUTCOME_KINDS
from routebook.functions.slots import WORKDAYS
from routebook.functions.text import MISSING_MARKERS
from routebook.plans.customers.habits import customer_volume_classes
from routebook.plans.daily.profile import approx_input_profile
from routebook.plans.history.transitions import long_run_outcome_shares
from routebook.plans.invoices.estimates import (
    approx_lookback_buyers,
    approx_order_size_quantiles,
)
from routebook.plans.reasons.wording import reason_spelling_map
from routebook.plans.schedule.balance import route_rebalance
from routebook.plans.schedule.call_lists import due_stops
from routebook.plans.visits.log import survey_callback_sample
from routebook.schemas import EXPORT_SCHEMAS
from routebook.sql import load_statement
from tests.support.compare import (
    assert_same_rows,
    to_pandas_df,
    query,
    run_sql_statement,
    to_sorted_tuples,
)
from tests.support.tables import (
    CALENDAR_START,
    make_dirty_tables,
    add_seq,
    write_tables,
)

INVOICES_WITH_HOME_STOPS_SQL = f"""
    FROM ({load_statement("known_invoices")}) LEFT JOIN ({load_statement("home_stops")}) USING (customer_id)
    WHERE day >= '2023-08-14'
"""


@pytest.fixture(params=["dirty_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def reference_spelling_map(reasons: list[str | None]) -> list[tuple]:
    valid_reasons = [text for text in reasons if text not in (None, *MISSING_MARKERS)]
    counts = Counter(
        filter(
            None,
            (
                re.sub(r"[ \t\r\n]+", " ", text).strip(" ").lower()
                for text in valid_reasons
            ),
        )
    )
    frequent_reasons = [
        text for text, count in counts.items() if count * 100 >= counts.total()
    ]
    rows = []
    for text, count in counts.items():
        distance, _, nearest = min(
            (edit_distance(candidate, text), -counts[candidate], candidate)
            for candidate in frequent_reasons
        )
        rows.append(
            (text, count, *((nearest, distance) if distance <= 2 else (None, None)))
        )
    return rows


def test_spelling_map_matches_brute_force_on_sample_data(spark, sample_dir):
    reasons = query(sample_dir, "SELECT reason FROM surveys")["reason"].to_pylist()
    assert_same_rows(
        reason_spelling_map(spark, sample_dir), reference_spelling_map(reasons)
    )


def test_spelling_map_matches_brute_force_on_synthetic_typos(spark, tmp_path):
    rng = random.Random(0)
    reason_counts = {
        "closed": 300,
        "closet": 300,
        "closer": 200,
        "fermé 🚚": 100,
        "no": 100,
        "休み": 100,
        "a" * 90: 50,
    }
    reasons = [None, "N/A", " ", *Counter(reason_counts).elements()]
    # Generate synthetic typos.
    for _ in range(800):
        chars = list(rng.choice(list(reason_counts)))
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(chars))
            chars[position : position + rng.randint(0, 1)] = rng.choice(
                ["", "d", "T", "É", "🚚", "休", "\t"]
            )
        reasons.append("".join(chars))

    surveys = add_seq([(None, None, reason) for reason in reasons])
    assert_same_rows(
        reason_spelling_map(spark, write_tables(tmp_path, surveys=surveys)),
        reference_spelling_map(reasons),
    )


def test_long_run_shares_match_markov_stationary_distribution(spark, dirty_dir):
    transition_counts = defaultdict(lambda: np.ones((4, 4)))
    for row in run_sql_statement(dirty_dir, "past_kinds").to_pylist():
        if row["next_kind"]:
            transition_counts[row["territory"]][
                OUTCOME_KINDS.index(row["kind"]), OUTCOME_KINDS.index(row["next_kind"])
            ] += 1
    expected = []
    for territory, matrix in transition_counts.items():
        stationary = np.linalg.matrix_power(
            matrix / matrix.sum(axis=1, keepdims=True), 4096
        )[0]
        expected.append(
            (territory, matrix.sum() - 16, *(stationary / stationary.sum()))
        )
    assert_same_rows(long_run_outcome_shares(spark, dirty_dir), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_route_rebalance_balances_every_week_with_minimum_moves(spark, data_dir):
    plan = to_pandas_df(route_rebalance(spark, data_dir))
    calls_sql = """
        SELECT DISTINCT territory, phase, day_of_week, customer_id FROM stops
        WHERE territory NOT NULL AND customer_id NOT NULL AND phase BETWEEN 1 AND 4 AND day_of_week BETWEEN 2 AND 6
    """
    assert_same_rows(
        plan.iloc[:, :4].itertuples(index=False), query(data_dir, calls_sql)
    )
    assert not plan.duplicated(
        ["territory", "phase", "customer_id", "new_day_of_week"]
    ).any()
    for _, week in plan.groupby(["territory", "phase"]):
        before, after = (
            sorted((week[column] == day).sum() for day in WORKDAYS)
            for column in plan.columns[[2, 4]]
        )
        assert sum(after) == len(week) and after[-1] - after[0] <= 1
        min_moves = sum(max(old - new, 0) for old, new in zip(before, after))
        assert (
            set(week.week_moves)
            == {min_moves}
            == {(week.day_of_week != week.new_day_of_week).sum()}
        )


def test_callback_sample_is_unbiased(spark, data_dir):
    visits = to_pandas_df(run_sql_statement(data_dir, "visit_log")).fillna(
        {"territory": "(none)"}
    )
    candidates = visits[visits.surveyed & ~visits.served]
    sample = to_pandas_df(survey_callback_sample(spark, data_dir)).fillna(
        {"territory": "(none)"}
    )
    keys = ["territory", "customer_id", "visit_day"]
    assert len(sample[keys].drop_duplicates().merge(candidates)) == len(sample)

    stratum_sizes = candidates.groupby("territory").size()
    for territory, size in stratum_sizes.items():
        stratum_sample = sample[sample.territory == territory]
        assert sorted(stratum_sample.pick) == list(range(1, min(size, 5) + 1))
        assert set(stratum_sample.candidates) == {
            size
        } and stratum_sample.weight.sum() == pytest.approx(size)

    inclusion_prob = candidates.territory.map(
        stratum_sizes.clip(upper=5) / stratum_sizes
    )
    midpoint = (CALENDAR_START + timedelta(days=84)).date()
    for predicate in (
        lambda df: df.customer_id % 2 == 0,
        lambda df: df.visit_day < midpoint,
    ):
        assert abs(
            predicate(sample).sum() - inclusion_prob[predicate(candidates)].sum()
        ) <= 2 * math.sqrt(len(sample))


def test_callback_sample_is_independent_of_row_order(spark, dirty_dir, tmp_path):
    reversed_dir = write_tables(
        tmp_path, **{name: rows[::-1] for name, rows in make_dirty_tables().items()}
    )
    assert to_sorted_tuples(
        survey_callback_sample(spark, reversed_dir)
    ) == to_sorted_tuples(survey_callback_sample(spark, dirty_dir))


def test_approx_buyer_counts_are_within_tolerance(spark, data_dir):
    buyers = defaultdict(set)
    sales = query(
        data_dir,
        f"SELECT region, day, customer_id {INVOICES_WITH_HOME_STOPS_SQL} AND is_sale AND day <= '2024-01-29'",
    )
    for region, day, customer_id in to_sorted_tuples(sales):
        buyers[region, day].add(customer_id)

    estimates = to_sorted_tuples(approx_lookback_buyers(spark, data_dir))
    assert len(estimates) == len({region for region, _ in buyers}) * 169
    for region, end_day, *counts in estimates:
        for lookback_days, estimate in zip((6, 28), counts):
            exact = len(
                set().union(
                    *(
                        buyers[region, end_day - timedelta(days=offset)]
                        for offset in range(lookback_days)
                    )
                )
            )
            assert abs(estimate - exact) <= (max(2, 0.04 * exact) if exact else 0)


def test_order_size_quantiles_are_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    orders = query(
        data_dir,
        f"SELECT channel, day, cases {INVOICES_WITH_HOME_STOPS_SQL} AND cases > 0 AND day <= '2024-01-28'",
    )
    for channel, day, cases in to_sorted_tuples(orders):
        groups[
            channel, day - timedelta(days=(day - CALENDAR_START.date()).days % 28)
        ].append(cases)

    for channel, cycle, count, *quantiles in to_sorted_tuples(
        approx_order_size_quantiles(spark, data_dir)
    ):
        cases = np.array(groups.pop((channel, cycle)))
        assert count == len(cases)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in cases
            assert (
                (cases < value).mean() - 0.002
                <= probability
                <= (cases <= value).mean() + 0.002
            )
    assert not groups


def test_input_profile_has_exact_counts_and_distinct_estimates_within_tolerance(
    spark, data_dir
):
    profile = {
        (table, column): counts
        for table, column, *counts in to_sorted_tuples(
            approx_input_profile(spark, data_dir)
        )
    }
    for table in EXPORT_SCHEMAS:
        for column, values in query(data_dir, f"FROM {table}").to_pydict().items():
            non_missing = [
                value
                for value in values
                if not pd.isna(value) and value not in MISSING_MARKERS
            ]
            row_count, missing_count, distinct_count = profile.pop((table, column))
            assert (row_count, missing_count) == (
                len(values),
                len(values) - len(non_missing),
            )
            assert distinct_count <= len(non_missing) and abs(
                distinct_count - len(set(non_missing))
            ) <= max(2, 0.05 * len(set(non_missing)))
    assert not profile


def test_customer_on_volume_class_boundary_is_assigned_to_next_class(spark, tmp_path):
    invoices = add_seq(
        [
            (customer_id, CALENDAR_START, cases)
            for customer_id, cases in enumerate([0.7, 0.1, 0.1, 0.05, 0.05])
        ]
    )
    classes_df = customer_volume_classes(
        spark, write_tables(tmp_path, invoices=invoices)
    )
    assert [row[-1] for row in to_sorted_tuples(classes_df)] == list("AABBC")


def test_call_lists_are_partitioned_by_day_and_region(spark, tmp_path):
    stops = add_seq([(1, "T1", 1, 2), (2, "T2", 2, 7)])
    territories = add_seq([("T1", "North"), ("T2", "South")])
    due_stops(
        spark,
        write_tables(tmp_path / "in", stops=stops, territories=territories),
        output_dir=str(tmp_path),
    )
    assert sorted(
        path.parts[-3:-1] for path in (tmp_path / "call_lists").rglob("*.parquet")
    ) == [
        ("due_day=2024-01-29", "region_key=North"),
        ("due_day=2024-02-10", "region_key=South"),
    ]
