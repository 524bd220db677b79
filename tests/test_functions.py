"""Tests for the sum, rounding, date and text column functions."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pyarrow as pa

from routebook.functions.dates import (
    cycle_start,
    hour_start,
    next_workday,
    previous_workday,
    next_run_time,
    week_start,
)
from routebook.functions.quantities import exact_sum, is_order, is_sale, two_decimals
from routebook.functions.slots import phase_code, weekday_code
from routebook.functions.text import (
    MISSING_MARKERS,
    clean_reason,
    known_text,
    loose_code,
)
from routebook.run import DEFAULT_RUN, Period
from tests.support.compare import to_sorted_tuples


def apply_column_function(spark, function, values: list) -> list:
    schema = "x timestamp_ntz" if isinstance(values[0], datetime) else None
    df = spark.createDataFrame(pa.table({"x": values}), schema)
    return df.select(function("x")).toArrow()[0].to_pylist()


def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(spark):
    rng = random.Random(0)
    values = [Decimal(rng.randint(-(10**11), 10**11)).scaleb(-6) for _ in range(5000)]
    df = spark.createDataFrame(pa.table({"x": list(map(float, values))}))
    totals = {
        df.repartition(num_partitions).agg(exact_sum("x")).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert totals == {float(sum(values))}


def test_exact_sum_treats_null_and_nan_as_zero_and_does_not_overflow(spark):
    groups = {
        1: [None, math.nan],
        2: [0.1, 0.2, None],
        3: [9e12, 9e12, 0.5],
        4: [math.inf, 1.0],
        5: [1e-9],
    }
    df = spark.createDataFrame(
        [(key, x) for key, xs in groups.items() for x in xs], "key int, x double"
    )
    sums_df = df.groupBy("key").agg(exact_sum("x"))
    assert to_sorted_tuples(sums_df) == [
        (1, 0),
        (2, 0.3),
        (3, 18e12 + 0.5),
        (4, math.inf),
        (5, 0),
    ]


def test_two_decimals_rounds_binary_ties_to_even_and_normalizes_negative_zero(spark):
    results = apply_column_function(
        spark, two_decimals, [0.125, 0.375, 1.015, -0.004, None]
    )
    assert list(map(repr, results)) == ["0.12", "0.38", "1.01", "0.0", "None"]


def test_is_sale_and_is_order_classify_quantities(spark):
    quantities = [2.0, -2.0, 0.0, -0.0, math.nan, math.inf, None]
    assert apply_column_function(spark, is_sale, quantities) == [
        True,
        True,
        False,
        False,
        True,
        True,
        True,
    ]
    assert apply_column_function(spark, is_order, quantities) == [
        True,
        False,
        False,
        False,
        False,
        False,
        None,
    ]


def test_adjacent_workdays_and_week_start_for_each_day_of_week(spark):
    week = [date(2024, 1, day) for day in range(22, 29)]
    assert [
        day.day for day in apply_column_function(spark, previous_workday, week)
    ] == [19, 22, 23, 24, 25, 26, 26]
    assert [day.day for day in apply_column_function(spark, next_workday, week)] == [
        23,
        24,
        25,
        26,
        29,
        29,
        29,
    ]
    assert set(apply_column_function(spark, week_start, week)) == {week[0]}


def test_timestamps_are_unaffected_by_session_time_zone_dst_gap(spark):
    assert apply_column_function(spark, hour_start, [datetime(2023, 9, 3, 0, 30)]) == [
        datetime(2023, 9, 3)
    ]
    deadlines = apply_column_function(
        spark, lambda x: next_run_time(x, time(8, 15)), [datetime(2023, 9, 1, 23), None]
    )
    assert deadlines == [datetime(2023, 9, 4, 8, 15), None]


def test_cycle_boundaries_before_and_after_origin(spark):
    origin = DEFAULT_RUN.history_start
    starts = apply_column_function(
        spark,
        lambda x: cycle_start(x, origin),
        [date(2023, 8, 13), origin, date(2023, 9, 11)],
    )
    assert starts == [date(2023, 7, 17), origin, date(2023, 9, 11)]
    assert DEFAULT_RUN.cycle() == Period(date(2024, 1, 29), date(2024, 2, 25))
    assert DEFAULT_RUN.closed_cycles == Period(origin, date(2024, 1, 28))


def test_day_bitsets_match_python_sets_across_word_boundaries(spark):
    period = DEFAULT_RUN.history
    day_sets = period.day_sets
    query_dates = [period.first + timedelta(days=offset) for offset in range(-70, 260)]
    member_dates = {
        period.first + timedelta(days=offset) for offset in (0, 1, 62, 126, 127, 168)
    }
    dates_df = spark.createDataFrame(
        [(day,) for day in [*member_dates, *member_dates, None]], "day date"
    )
    [bitset_words] = dates_df.agg(day_sets.collect("day")).first()

    for bitset, expected_dates in ((bitset_words, member_dates), (None, set())):
        query_df = spark.createDataFrame(
            [(day, bitset) for day in query_dates], "day date, days array<bigint>"
        )
        result_df = query_df.select(
            "day",
            *(
                func("days", "day")
                for func in (day_sets.has, day_sets.next_after, day_sets.count_after)
            ),
        )
        dates_after = {
            day: [other for other in expected_dates if other > day]
            for day in query_dates
        }
        assert to_sorted_tuples(result_df) == [
            (
                day,
                day in expected_dates,
                min(dates_after[day], default=None),
                len(dates_after[day]),
            )
            for day in query_dates
        ]


def test_weekday_and_phase_names_require_exact_match(spark):
    assert apply_column_function(
        spark, weekday_code, ["Sunday", "Saturday", "monday", "Monday ", None]
    ) == [1, 7, None, None, None]
    assert apply_column_function(
        spark, phase_code, ["One", "Four", "ONE", "Five", ""]
    ) == [1, 4, None, None, None]


def test_missing_value_markers_require_exact_match(spark):
    assert set(apply_column_function(spark, known_text, list(MISSING_MARKERS))) == {
        None
    }
    assert apply_column_function(spark, known_text, ["none", " NA", "N/a"]) == [
        "none",
        " NA",
        "N/a",
    ]


def test_normalizes_reasons_and_codes(spark):
    reasons = [" Store\t\r\nCLOSED ", "FERMÉ", " \t", "N/A", "N/A ", "a\u00a0b"]
    assert apply_column_function(spark, clean_reason, reasons) == [
        "store closed",
        "fermé",
        None,
        None,
        "n/a",
        "a\u00a0b",
    ]
    assert apply_column_function(spark, loose_code, [" T1 ", "Ö5", "T1\t"]) == [
        "t1",
        "Ö5",
        "t1\t",
    ]
