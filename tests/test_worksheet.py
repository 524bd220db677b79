"""Test the daily worksheet's input validation and check its business rules against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from routebook import InputError, Period, Run, build_worksheet
from routebook.functions.dates import timestamp_literal
from routebook.operators.replay import replay_worksheets
from routebook.plans.daily.worksheet import stop_worksheet
from routebook.run import DEFAULT_RUN
from routebook.sources.tables import Tables
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.tables import EXPECTED_DAY, at, add_seq, write_tables

DAY = EXPECTED_DAY
DONE = "Completed"
RECENT = "Service Completed In Last 6 Days"
NON_BUY = "6 Day Non Buy"
MISSED = "Missed Stop"

CALENDAR = [
    (at("2024-01-26"), "Friday", "Four"),
    (DAY, "Monday", "One"),
    (DAY, "Monday", "Two"),
]
TERRITORIES = [("T1", "North"), ("T2", "South"), ("T2", "West"), (None, "Unassigned")]
STOPS = [
    *(
        (customer, "T1", 1, 2)
        for customer in (1, 2, 5, 6, 7, 8, 9, 10, 11, 12, 13, 17, 18, 19, None, None)
    ),
    (3, "T2", 1, 2),
    (4, "T2", 1, 2),
    (14, "T9", 1, 2),
    (14, "T1", 1, 2),
    (15, "T1", 2, 2),
    (16, "T1", 1, 3),
    (20, None, 1, 2),
    (2, "T1", 4, 6),
]
INVOICES = [
    (1, DAY, 10),
    (1, DAY, 2.5),
    (2, at("2024-01-25"), 4),
    (3, at("2024-01-24"), 9),
    (5, DAY, 0),
    (6, DAY, -3),
    (7, DAY, 5),
    (7, DAY, -5),
    (8, at("2024-01-30"), 8),
    (9, at("2024-02-01"), 7),
    (10, at("2024-01-25"), 6),
    (10, at("2024-01-26"), None),
    (11, DAY, math.nan),
    (12, DAY, 0.125),
    (15, DAY, 1),
    (17, at("2024-01-29 14:30"), 2),
    (18, at("2024-01-30 07:00"), 3),
    (19, DAY, 0.004),
    (None, DAY, 11),
]
SURVEYS = [
    (3, at("2024-01-26"), "Store Closed"),
    (4, DAY, "Store Closed"),
    (12, DAY, "Overstocked"),
    (13, DAY, None),
    (13, DAY, "Store Closed"),
    (20, DAY, "N/A"),
]

COLUMNS = "region sale_made net_cases positive_sale last_sale_ts last_sale_cases service_status outcome".split()
EXPECTED_ROWS_BY_RULE = {
    "the last of a day's invoices is the last sale": (
        1,
        "North",
        "Yes",
        12.5,
        1,
        DAY,
        2.5,
        DONE,
        DONE,
    ),
    "five dates back is recent": (
        2,
        "North",
        "No",
        None,
        0,
        at("2024-01-25"),
        4,
        RECENT,
        RECENT,
    ),
    "six dates back is not, nor is an older survey": (
        3,
        "South",
        "No",
        None,
        0,
        None,
        None,
        NON_BUY,
        MISSED,
    ),
    "a reason explains a non-buy": (
        4,
        "South",
        "No",
        None,
        0,
        None,
        None,
        NON_BUY,
        "Store Closed",
    ),
    "zero cases complete a stop": (5, "North", "Yes", 0, 0, None, None, DONE, DONE),
    "a net return counts as positive": (6, "North", "Yes", -3, 1, DAY, -3, DONE, DONE),
    "a reversed sale completes a stop": (7, "North", "Yes", 0, 0, DAY, -5, DONE, DONE),
    "the run's own date is left out": (
        8,
        "North",
        "No",
        None,
        0,
        None,
        None,
        NON_BUY,
        MISSED,
    ),
    "a future invoice is recent": (
        9,
        "North",
        "No",
        None,
        0,
        at("2024-02-01"),
        7,
        RECENT,
        RECENT,
    ),
    "an unknown last quantity is completed": (
        10,
        "North",
        "No",
        None,
        0,
        at("2024-01-26"),
        None,
        NON_BUY,
        DONE,
    ),
    "unknown quantities sum to zero": (11, "North", "Yes", 0, 0, DAY, None, DONE, DONE),
    "ties go to even, and a reason beats a sale": (
        12,
        "North",
        "Yes",
        0.12,
        1,
        DAY,
        0.125,
        DONE,
        "Overstocked",
    ),
    "a blank first survey hides a reason": (
        13,
        "North",
        "No",
        None,
        0,
        None,
        None,
        NON_BUY,
        MISSED,
    ),
    "the first stop gives the territory": (
        14,
        None,
        "No",
        None,
        0,
        None,
        None,
        NON_BUY,
        MISSED,
    ),
    "a time of day defeats the match": (
        17,
        "North",
        "No",
        None,
        0,
        at("2024-01-29 14:30"),
        2,
        RECENT,
        RECENT,
    ),
    "later on the run's date is recent": (
        18,
        "North",
        "No",
        None,
        0,
        at("2024-01-30 07:00"),
        3,
        RECENT,
        RECENT,
    ),
    "the flag follows the two decimals": (
        19,
        "North",
        "Yes",
        0,
        0,
        DAY,
        0.004,
        DONE,
        DONE,
    ),
    "null territories match, and N/A is no reason": (
        20,
        "Unassigned",
        "No",
        None,
        0,
        None,
        None,
        NON_BUY,
        MISSED,
    ),
    "null customers match but have no quantities": (
        None,
        "North",
        "Yes",
        None,
        0,
        None,
        None,
        DONE,
        DONE,
    ),
}


@pytest.fixture(scope="module")
def traced_dir(tmp_path_factory) -> str:
    tables = {
        "stops": STOPS,
        "invoices": INVOICES,
        "surveys": SURVEYS,
        "route_calendar": CALENDAR,
        "territories": TERRITORIES,
    }
    return write_tables(
        tmp_path_factory.mktemp("traced"),
        **{name: add_seq(rows) for name, rows in tables.items()},
    )


@pytest.fixture(scope="module")
def traced(spark, traced_dir) -> list[tuple]:
    return to_sorted_tuples(
        stop_worksheet(spark, traced_dir).select("customer_id", *COLUMNS)
    )


@pytest.fixture
def inputs(spark, traced_dir) -> dict:
    tables = Tables(spark, traced_dir)
    return {
        name: getattr(tables, name)
        for name in ("stops", "invoices", "surveys", "calendar", "territories")
    }


@pytest.mark.parametrize("rule", EXPECTED_ROWS_BY_RULE)
def test_rule_produces_expected_row(traced, rule):
    assert [row for row in traced if row[0] == EXPECTED_ROWS_BY_RULE[rule][0]] == [
        EXPECTED_ROWS_BY_RULE[rule]
    ]


def test_includes_only_due_customers(traced):
    assert traced == to_sorted_tuples(EXPECTED_ROWS_BY_RULE.values())


def test_output_is_independent_of_row_order_and_join_key_type(inputs, traced):
    shuffled_inputs = {
        name: df.orderBy(F.desc("seq")).repartition(5) for name, df in inputs.items()
    }
    for name in ("stops", "invoices", "surveys"):
        shuffled_inputs[name] = shuffled_inputs[name].withColumn(
            "customer_id", F.col("customer_id").cast("string")
        )
    worksheet_df = build_worksheet(**shuffled_inputs, run=DEFAULT_RUN)
    assert_same_rows(
        worksheet_df.select(F.col("customer_id").cast("bigint"), *COLUMNS), traced
    )


def test_monday_run_evaluates_friday_and_labels_use_lookback_days(inputs):
    worksheet_df = build_worksheet(
        **inputs, run=Run(at("2024-01-29 08:00"), lookback_days=10)
    )
    assert to_sorted_tuples(
        worksheet_df.select("customer_id", "expected_day", "outcome")
    ) == [(2, date(2024, 1, 26), "Service Completed In Last 10 Days")]


def test_midnight_run_includes_one_extra_lookback_date(inputs):
    worksheet_df = build_worksheet(**inputs, run=Run(at("2024-01-30 00:00")))
    assert worksheet_df.where("customer_id = 3").first().outcome == RECENT


@pytest.mark.parametrize(
    "run",
    [
        Run(at("2024-01-29 14:00"), lookback_days=2),
        Run(at("2024-01-29 00:00"), lookback_days=3),
        Run(at("2023-09-05 00:30"), lookback_days=20),
    ],
)
def test_replay_matches_daily_job_as_of_run_time(spark, dirty_dir, run):
    stops, invoices, surveys, calendar, territories = Tables(spark, dirty_dir).exports()
    period = Period(run.expected_day, run.expected_day)
    replayed_df = replay_worksheets(
        stops, invoices, surveys, calendar, period, run
    ).drop("kind")
    as_of_invoices = invoices.where(F.col("invoice_ts") <= timestamp_literal(run.time))
    daily_rows = to_sorted_tuples(
        build_worksheet(
            stops, as_of_invoices, surveys, calendar, territories, run
        ).select(*replayed_df.columns)
    )
    assert daily_rows and to_sorted_tuples(replayed_df) == daily_rows


def test_extra_columns_pass_through_and_conflicting_names_get_suffixes(inputs):
    inputs["stops"] = inputs["stops"].withColumns(
        {"Cust. `No`": F.lit("c"), "district": F.lit("own")}
    )
    inputs["territories"] = inputs["territories"].withColumn("Depot.Name", F.lit("d"))
    row = build_worksheet(**inputs, run=DEFAULT_RUN).where("customer_id = 1").first()
    assert (row["Cust. `No`"], row["Depot.Name"], row.district_x, row.district_y) == (
        "c",
        "d",
        "own",
        None,
    )


def test_rejects_extra_column_with_reserved_name(inputs):
    inputs["stops"] = inputs["stops"].withColumn("Outcome", F.lit("x"))
    with pytest.raises(InputError, match="stops.*Outcome"):
        build_worksheet(**inputs, run=DEFAULT_RUN)


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("stops", "phase"),
        ("invoices", "total_cases"),
        ("surveys", "reason"),
        ("calendar", "day_name"),
        ("territories", "territory"),
    ],
)
def test_missing_column_error_includes_table_and_column_names(inputs, table, column):
    inputs[table] = inputs[table].drop(column)
    with pytest.raises(InputError, match=f"{table}.*{column}"):
        build_worksheet(**inputs, run=DEFAULT_RUN)


@pytest.mark.parametrize(
    ("calendar", "message"),
    [
        ([(at("2024-01-29 06:00"), "Monday", "One")], "no row for 2024-01-29"),
        (
            [(DAY, "Monday ", "One"), (DAY, "Monday", "One")],
            "unknown weekday 'Monday '",
        ),
        ([(DAY, "Monday", "one")], "unknown phase 'one'"),
        ([(DAY, "Monday", None)], "unknown phase None"),
    ],
)
def test_rejects_missing_or_invalid_calendar_slot(spark, tmp_path, calendar, message):
    with pytest.raises(InputError, match=message):
        stop_worksheet(spark, write_tables(tmp_path, route_calendar=add_seq(calendar)))


def test_no_due_customers_returns_empty_dataframe_with_full_schema(
    spark, tmp_path, traced_dir
):
    worksheet_df = stop_worksheet(
        spark, write_tables(tmp_path, invoices=add_seq(INVOICES))
    )
    assert worksheet_df.dtypes == stop_worksheet(spark, traced_dir).dtypes
    assert worksheet_df.isEmpty()


@pytest.mark.parametrize(
    ("day", "expected"),
    [(22, 19), (23, 22), (24, 23), (25, 24), (26, 25), (27, 26), (28, 26)],
)
def test_expected_day_skips_the_weekend(day, expected):
    assert Run(datetime(2024, 1, day, 8)).expected_day == date(2024, 1, expected)


def test_run_requires_naive_datetime_and_positive_lookback():
    with pytest.raises(ValueError, match="without a zone"):
        Run(datetime(2024, 1, 30, tzinfo=timezone.utc))
    with pytest.raises(ValueError, match="at least one day"):
        Run(datetime(2024, 1, 30), lookback_days=0)
