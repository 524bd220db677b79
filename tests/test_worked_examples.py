"""Test reports against hand-calculated expected results. All customers and reasons are synthetic."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from routebook.catalog import JOBS
from tests.support.compare import assert_same_rows
from tests.support.tables import EXPECTED_DAY, CALENDAR_START, at, add_seq, write_tables

iso_date = date.fromisoformat
RECENT_SERVICE_STATUS = "Service Completed In Last 6 Days"

# Five customers are due on the first Monday of each of seven cycles. Customer 1 always buys, 2 churns
# after two visits, 3 buys on the preceding Thursday, 4 never buys, and 5 is unserved on the last two visits.
MONDAYS = [CALENDAR_START + timedelta(weeks=4 * cycle) for cycle in range(7)]
THURSDAYS = [monday - timedelta(days=4) for monday in MONDAYS[1:]]
DAYS = [monday.date() for monday in MONDAYS]
ARRIVALS = {MONDAYS[4]: at("2023-12-05 08:00"), MONDAYS[5]: at("2024-01-02 10:30")}
HISTORY_TABLES = {
    "territories": [("T1", "North", "N1"), ("T2", "South", "S1")],
    "stops": [
        *((n, "T1", 1, 2, n, f"Shop {n}", "kiosk") for n in (4, 3, 2, 1)),
        (5, "T2", 1, 2, 1, "Shop 5", "bar"),
    ],
    "invoices": [
        *((1, monday, 10, None, ARRIVALS.get(monday)) for monday in MONDAYS),
        *((2, monday, cases) for monday, cases in zip(MONDAYS, (2, 4))),
        *((3, thursday, 1) for thursday in THURSDAYS),
        *((5, monday, 3) for monday in MONDAYS[:5]),
        (5, at("2024-01-24"), 7),
    ],
    "surveys": [
        (2, MONDAYS[2], "Store Closed"),
        (2, MONDAYS[6], "store  closed"),
        (5, MONDAYS[0], "Overstocked"),
    ],
}

NORTH_TODAY = (4, 1, 1, 1, 1, 0.25, 10.0)
SOUTH_TODAY = (1, 0, 0, 1, 0, 1.0, 0.0)
# Counts of completed, recent, missed and explained visits for each Monday.
NORTH_OUTCOME_COUNTS = [
    (2, 0, 2, 0),
    (2, 1, 1, 0),
    (1, 1, 1, 1),
    *[(1, 1, 2, 0)] * 3,
    (1, 1, 1, 1),
]
SOUTH_OUTCOME_COUNTS = [(0, 0, 0, 1), *[(1, 0, 0, 0)] * 4, *[(0, 0, 1, 0)] * 2]
NEXT_DAYS = dict(zip(DAYS, [*DAYS[1:], None]))

# Expected rows for each report run on HISTORY_TABLES. Long reports are filtered by a "where" clause in the key.
EXPECTED_REPORTS = {
    "outcome_rollup": [
        ("territory", "North", "N1", "T1", *NORTH_TODAY),
        ("district", "North", "N1", None, *NORTH_TODAY),
        ("region", "North", None, None, *NORTH_TODAY),
        ("territory", "South", "S1", "T2", *SOUTH_TODAY),
        ("district", "South", "S1", None, *SOUTH_TODAY),
        ("region", "South", None, None, *SOUTH_TODAY),
        ("total", None, None, None, 5, 1, 1, 2, 1, 0.4, 10.0),
    ],
    "follow_up_list": [
        (4, "North", 1, "T1", "Shop 4", 0, None),
        (5, "South", 1, "T2", "Shop 5", 7, iso_date("2024-01-24")),
    ],
    "lookback_sensitivity where lookback_days BETWEEN 5 AND 7": [
        (5, "North", 4, 1, 0, 2, 1),
        *((days, "North", 4, 1, 1, 1, 1) for days in (6, 7)),
        *((days, "South", 1, 0, 0, 1, 0) for days in (5, 6)),
        (7, "South", 1, 0, 1, 0, 0),
    ],
    "territory_weekly_service": [
        *(
            ("T1", day, "North", 4, *counts, counts[2] / 4, counts[2] / 4, 1)
            for day, counts in zip(DAYS, NORTH_OUTCOME_COUNTS)
        ),
        *(
            ("T2", day, "South", 1, *counts, counts[2], counts[2], 1)
            for day, counts in zip(DAYS, SOUTH_OUTCOME_COUNTS)
        ),
    ],
    "customer_service_card": [
        (1, "T1", 7, 7, 0, 0, 0, None, "completed,completed,completed,completed"),
        (2, "T1", 7, 2, 0, 3, 2, DAYS[5], "missed,missed,missed,explained"),
        (3, "T1", 7, 0, 6, 1, 0, DAYS[0], "recent,recent,recent,recent"),
        (4, "T1", 7, 0, 0, 7, 0, DAYS[6], "missed,missed,missed,missed"),
        (5, "T2", 7, 4, 0, 2, 1, DAYS[6], "completed,completed,missed,missed"),
    ],
    "outcome_transitions where region = 'North'": [
        ("North", "completed", "completed", 7, 0.875),
        ("North", "completed", "explained", 1, 0.125),
        ("North", "explained", "missed", 1, 1.0),
        ("North", "missed", "missed", 8, 0.8),
        ("North", "missed", "explained", 1, 0.1),
        ("North", "missed", "recent", 1, 0.1),
        ("North", "recent", "recent", 5, 1.0),
    ],
    "retention_after_misses": [
        (DAYS[0], 1, 1, 1, 1.0),
        (DAYS[1], 0, 4, 3, 0.75),
        *((DAYS[cycle], 0, 3, 3, 1.0) for cycle in (0, 2, 3, 4)),
    ],
    "visit_log where visit_day = '2024-01-29' AND customer_id < 4": [
        (DAYS[6], 1, "T1", "North", "kiosk", 1, True, False, 10.0),
        (DAYS[6], 2, "T1", "North", "kiosk", 2, False, True, None),
        (DAYS[6], 3, "T1", "North", "kiosk", 3, False, False, None),
    ],
    "service_cube where rolled_up IN (0, 7)": [
        (0, "North", "kiosk", 2, 28, 9, 2, 9 / 28, 2 / 19),
        (0, "South", "bar", 2, 7, 5, 0, 5 / 7, 0.0),
        (7, None, None, None, 35, 14, 2, 0.4, 2 / 21),
    ],
    "unserved_streaks": [
        (2, DAYS[2], DAYS[6], 5, 2, "T1", True),
        *((customer, DAYS[0], DAYS[6], 7, 0, "T1", True) for customer in (3, 4)),
    ],
    "abandoned_routes": [("T1", day, "ended_early", 4, 1, 3, 2) for day in DAYS[3:6]],
    "standstill_days": [("South", day, 1, 0, 0.0, 1.0) for day in DAYS[5:]],
    "late_invoice_restatements": [
        (DAYS[5], 1, "T1", at("2024-01-02 08:00"), at("2024-01-02 10:30"), 2, 10.0)
    ],
    "makeup_delay where customer_id IN (3, 5)": [
        *(
            (day, 3, "T1", thursday, 24, NEXT_DAYS[day], True)
            for day, thursday in zip(DAYS, THURSDAYS)
        ),
        (DAYS[6], 3, "T1", None, None, None, False),
        (DAYS[5], 5, "T2", at("2024-01-24"), 23, DAYS[6], True),
        (DAYS[6], 5, "T2", None, None, None, False),
    ],
    "lost_cases_estimate": [
        *(("T1", day, 2, 0, 0.0) for day in DAYS[:2]),
        *(("T1", day, 3, 1, 3.0) for day in DAYS[2:]),
        *(("T2", day, 1, 1, 3.0) for day in DAYS[5:]),
    ],
    "off_schedule_sales": [
        *(
            (3, thursday.date(), 1, 1.0, day, -4, False)
            for thursday, day in zip(THURSDAYS, DAYS[1:])
        ),
        (5, iso_date("2024-01-24"), 1, 7.0, DAYS[6], -5, False),
    ],
    "dormant_customers": [
        (2, "T1", DAYS[1], 5, "store  closed"),
        (4, "T1", None, 7, None),
    ],
    "buying_cadence": [
        (1, 7, 28, 28, 1, 28),
        (2, 2, 28, 28, 1, 28),
        (3, 6, 28, 28, 1, 28),
        (5, 6, 28, 51, 1, 28),
    ],
    "better_visit_day": [(3, 2, 5, 6, 1.0)],
    "customer_coverage": [(4, "never_billed", 1, 0, 0, None)],
    "region_daily_volume where sale_day IN ('2024-01-01', '2024-01-25')": [
        ("North", iso_date("2024-01-01"), 1, 10, 0, 10, 10, 10),
        ("North", iso_date("2024-01-25"), 1, 1, 0, 1, 11, 1),
        ("South", iso_date("2024-01-01"), 0, 0, 0, 0, 0, 3),
        ("South", iso_date("2024-01-25"), 0, 0, 0, 0, 7, 0),
    ],
    "reason_breakdown": [
        ("North", "store closed", 1, 2, 1, 1.0),
        ("South", "overstocked", 1, 1, 1, 1.0),
    ],
    "survey_sale_conflicts": [(5, DAYS[0], "Overstocked", 1, 1, 3.0)],
    "route_load where calls > 0": [
        ("T1", 1, 2, 4, 11.0, 20.0),
        ("T2", 1, 2, 1, 7.0, 20.0),
    ],
    "due_stops where territory = 'T1'": [
        (DAYS[6], n, "T1", "North", f"Shop {n}", 1, n) for n in (1, 2, 3, 4)
    ],
}


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("history"),
        **{name: add_seq(rows) for name, rows in HISTORY_TABLES.items()},
    )


@pytest.fixture
def job(spark, tmp_path):
    """Return a function that runs a job on the given tables, prepending a 1-based seq column to each."""
    return lambda name, **tables: JOBS[name](
        spark,
        write_tables(
            tmp_path, **{table: add_seq(rows) for table, rows in tables.items()}
        ),
    )


@pytest.mark.parametrize("report", EXPECTED_REPORTS)
def test_report_matches_expected_rows(spark, history_dir, report):
    name, _, condition = report.partition(" where ")
    assert_same_rows(
        JOBS[name](spark, history_dir).where(condition or "true"),
        EXPECTED_REPORTS[report],
    )


def test_run_day_slots_handles_weekend_and_invalid_calendar_rows(job):
    calendar = [
        (at("2024-01-26"), "Thursday", "Four"),
        (at("2024-01-26"), "Friday", "One"),
    ]
    calendar += [
        (at("2024-01-29 06:00"), "Monday", "One"),
        (at("2024-01-30"), "Tuesday", "one"),
    ]
    assert_same_rows(
        job("run_day_slots", route_calendar=calendar).where(
            "run_day BETWEEN '2024-01-27' AND '2024-01-31'"
        ),
        [
            *(
                (date(2024, 1, day), iso_date("2024-01-26"), 2, 5, 4, "ok")
                for day in (27, 28, 29)
            ),
            (
                iso_date("2024-01-30"),
                iso_date("2024-01-29"),
                0,
                None,
                None,
                "no_calendar_day",
            ),
            (
                iso_date("2024-01-31"),
                iso_date("2024-01-30"),
                1,
                3,
                None,
                "unknown_word",
            ),
        ],
    )


def test_lookback_starts_at_cutoff_and_excludes_only_run_date_midnight_invoices(job):
    timestamps = [
        at("2024-01-24 07:59:59.999999"),
        at("2024-01-24 08:00"),
        EXPECTED_DAY,
        at("2024-01-30"),
        None,
    ]
    invoices = [*((1, ts, 0) for ts in timestamps), (None, at("2099-12-31"), math.nan)]
    assert_same_rows(
        job(
            "lookback_extract",
            invoices=invoices,
            surveys=[(2, timestamps[0], "x"), (2, timestamps[3], "N/A")],
        ),
        [
            ("invoice", 2, 1, timestamps[1], 0.0, None, False),
            ("invoice", 3, 1, EXPECTED_DAY, 0.0, None, True),
            ("invoice", 6, None, at("2099-12-31"), None, None, False),
            ("survey", 2, 2, timestamps[3], None, None, False),
        ],
    )


def test_net_cases_rounds_half_even_and_separates_non_midnight_invoices(job):
    invoices = [
        (1, CALENDAR_START, 0.1),
        (1, CALENDAR_START, 0.025),
        (2, CALENDAR_START, None),
        (3, CALENDAR_START, -2),
        (4, CALENDAR_START, 0.004),
    ]
    invoices += [
        (5, CALENDAR_START + timedelta(microseconds=1), 0.125),
        (None, CALENDAR_START, 1),
        (6, None, 1),
    ]
    assert_same_rows(
        job("daily_net_cases", invoices=invoices).drop("sale_day"),
        [
            (1, 2, 0.12, 1, 0, 0),
            (2, 1, 0, 0, 0, 0),
            (3, 1, -2, 1, 0, 0),
            (4, 1, 0, 0, 0, 0),
            (5, 0, None, 0, 1, 0.125),
        ],
    )


def test_last_sale_returns_one_row_per_customer_ignoring_zero_and_future_invoices(job):
    run_time = at("2024-01-30 08:00")
    invoices = [
        (1, EXPECTED_DAY, 9),
        (1, EXPECTED_DAY, -2),
        (1, run_time, 0),
        (2, CALENDAR_START, 5),
        (2, run_time, math.nan),
    ]
    invoices += [(3, run_time + timedelta(microseconds=1), 1), (4, CALENDAR_START, 1)]
    assert_same_rows(
        job(
            "customer_last_sale",
            stops=[(1,), (1,), (2,), (3,), (None,)],
            invoices=invoices,
        ),
        [(1, EXPECTED_DAY, -2.0, 1), (2, run_time, None, 0), (3, None, None, None)],
    )


def test_worksheet_rule_anomalies_are_flagged_and_corrected(job):
    timestamps = [
        "2024-01-29",
        "2024-01-29 14:00",
        "2024-02-05",
        "2024-01-26",
        "2024-01-29",
        "2024-01-24 14:00",
    ]
    tables = {
        "stops": [(customer, "T1", 1, 2) for customer in range(1, 9)],
        "invoices": [
            *zip(range(1, 7), map(at, timestamps), [0, 1, 1, None, 1, 1]),
            (8, at("2024-01-24"), 1),
        ],
        "surveys": [
            (5, EXPECTED_DAY, "Closed"),
            (7, EXPECTED_DAY, "N/A"),
            (7, EXPECTED_DAY, "Closed"),
        ],
    }
    findings = [
        "no_net_sale",
        "timed_invoice",
        "future_sale",
        "null_quantity",
        "reason_over_sale",
    ]
    audit_df = job("worksheet_rule_audit", **tables).select("customer_id", "finding")
    assert_same_rows(audit_df, [*enumerate(findings, 1), (7, "ignored_reason")])
    assert_same_rows(
        job("corrected_outcomes", **tables).drop("territory", "region"),
        [
            (1, "Completed", "Missed Stop"),
            (2, RECENT_SERVICE_STATUS, "Completed"),
            (3, RECENT_SERVICE_STATUS, "Missed Stop"),
            (4, "Completed", "Missed Stop"),
            (5, "Closed", "Completed"),
            (7, "Missed Stop", "Closed"),
            (8, "Missed Stop", RECENT_SERVICE_STATUS),
        ],
    )


def test_placeholder_date_is_not_classified_as_wrong_year_near_year_boundary(job):
    days = [
        "2000-01-01",
        "2099-12-31",
        "2023-01-20",
        "2023-07-01",
        "2023-11-27",
        "2024-02-09",
    ]
    misdated_df = job(
        "misdated_invoices",
        invoices=[(1, at(day), 1, None, at("2024-01-26 18:00")) for day in days],
    )
    assert_same_rows(
        misdated_df.select("seq", "cause", "suggested_day", "hides_misses"),
        [
            (1, "placeholder", iso_date("2024-01-26"), False),
            (2, "placeholder", iso_date("2024-01-26"), True),
            (3, "wrong_year", iso_date("2024-01-20"), False),
            (4, "unexplained", iso_date("2024-01-26"), False),
        ],
    )


@pytest.mark.parametrize("huge", [1e18, 1e300, math.inf])
def test_extreme_volume_is_class_a(job, huge):
    volumes = [(1, 5), (2, huge), (3, huge), (4, huge), (4, -huge)]
    classes_df = job(
        "customer_volume_classes",
        invoices=[(customer, CALENDAR_START, cases) for customer, cases in volumes],
    )
    assert_same_rows(
        classes_df,
        [(2, huge, 1, 0.5, "A"), (3, huge, 2, 1.0, "A"), (1, 5.0, 3, 1.0, "C")],
    )


def test_return_reverses_latest_sale_of_same_quantity_within_six_days(job):
    cutoff = CALENDAR_START + timedelta(days=6)
    after_cutoff = CALENDAR_START + timedelta(days=6, microseconds=1)
    invoices = [
        (1, CALENDAR_START, 2),
        (1, CALENDAR_START, 2),
        (1, cutoff, -2),
        (1, after_cutoff, -2),
        (1, CALENDAR_START, -2),
        (1, CALENDAR_START, -3),
    ]
    expected = [
        (3, 1, cutoff, 2, CALENDAR_START, 2, False),
        (5, 1, CALENDAR_START, 2, CALENDAR_START, 2, True),
    ]
    assert_same_rows(job("reversed_sales", invoices=invoices), expected)


def test_corrected_invoice_supersedes_original_with_different_date(job):
    invoices = [
        (1, CALENDAR_START, 5, 7, None),
        (1, EXPECTED_DAY, 4, 7, CALENDAR_START),
        (1, CALENDAR_START, 1, None),
        (1, CALENDAR_START, 1, None),
    ]
    assert_same_rows(
        job("resent_invoice_impact", invoices=invoices),
        [(1, CALENDAR_START.date(), 1, 7.0, 2.0, 5.0)],
    )


def test_outlier_requires_eight_orders_and_over_twenty_times_lower_median(job):
    quantities = [1, 1, 1, 2, 3, 3, 40, 41]
    invoices = [
        *((1, None, cases) for cases in quantities),
        *((2, None, cases) for cases in [*quantities[:6], 900, 0]),
    ]
    assert_same_rows(
        job("quantity_outliers", invoices=invoices), [(8, 1, None, 41.0, 8, 2.0, 20.5)]
    )


def test_detects_schedule_and_territory_data_quality_issues(job):
    stops = [
        (1, "A", 1, 2),
        (1, "B", 1, 2),
        (None, None, 5, 2),
        (2, "B", 1, 7),
        (2, "c ", 2, 3),
        (3, "D", 1, 2),
    ]
    territories = [
        ("A", "North"),
        ("B", "North"),
        ("B", None),
        ("C", "South"),
        ("D", None),
    ]
    findings_by_seq = {
        2: ["repeated_slot", "other_territory"],
        3: ["no_customer", "no_territory", "bad_slot"],
    }
    findings_by_seq |= {4: ["weekend_slot"], 5: ["other_territory"]}
    audit_df = job("schedule_audit", stops=stops).select("seq", "finding")
    assert_same_rows(
        audit_df,
        [
            (seq, finding)
            for seq, findings in findings_by_seq.items()
            for finding in findings
        ],
    )
    assert_same_rows(
        job("territory_lookup_audit", stops=stops, territories=territories),
        [
            ("A", "ok", 1, 1, "North", None),
            ("B", "conflicting", 2, 2, "North", None),
            ("C", "unused", 0, 1, "South", None),
            ("D", "no_region", 1, 1, None, None),
            ("c ", "unknown", 1, 0, None, "C"),
            (None, "unknown", 1, 0, None, None),
        ],
    )
    groups_df = job("territory_overlap_groups", stops=stops)
    assert_same_rows(
        groups_df,
        [("A", "A", 3, 1), ("B", "A", 3, 2), ("c ", "A", 3, 1), ("D", "D", 1, 0)],
    )


def test_detects_invoice_number_gaps_within_and_across_blocks(job):
    stops = [(1, "T1", 1, 2), (2, "T1", 1, 2), (3, "T1", 1, 2), (4, "T2", 1, 2)]
    invoice_numbers = [
        (1, 65_533),
        (4, 65_533),
        (3, 65_535),
        (4, 65_536),
        (1, 900_000),
        (1, None),
    ]
    invoices = [
        (customer, EXPECTED_DAY, 1, number) for customer, number in invoice_numbers
    ]
    invoices += [(1, None, 1, -(2**63)), (1, CALENDAR_START, 1, 2**63 - 1)]
    day = EXPECTED_DAY.date()
    assert_same_rows(
        job("invoice_number_gaps", stops=stops, invoices=invoices),
        [
            (1 - 2**63, 65_532, None, day, None, None),
            (65_534, 65_534, day, day, "T1", 1),
            (65_537, 899_999, day, day, None, None),
            (900_001, 2**63 - 2, day, CALENDAR_START.date(), None, None),
        ],
    )


def test_makeup_plan_prioritizes_longest_wait_until_next_visit(job):
    # Monday's four stops set the daily capacity, leaving room for one more on Tuesday and three on Thursday.
    stops = [
        *((customer, "T1", 1, 2) for customer in (1, 2, 3, 4)),
        *((customer, "T1", 1, 3) for customer in (7, 8, 9)),
    ]
    stops += [(1, "T1", 1, 5), (2, "T1", 3, 2), (5, None, 1, 2)]
    assert_same_rows(
        job("makeup_visit_plan", stops=stops, invoices=[(4, EXPECTED_DAY, 1)]).drop(
            "region"
        ),
        [
            (3, "T1", None, 1, iso_date("2024-01-30")),
            (2, "T1", iso_date("2024-02-12"), 2, iso_date("2024-02-01")),
            (1, "T1", iso_date("2024-02-01"), 3, None),
            (5, None, None, 1, None),
        ],
    )


def test_each_id_typo_type_resolves_to_missed_customer(job):
    stops = [(customer, "T1", 1, 2) for customer in (1234, 7008, 5550, 5551, 4444)]
    corrected_ids = {
        1243: 1234,
        134: 1234,
        12345: 1234,
        1284: 1234,
        8: 7008,
        5552: None,
        4445: None,
        2143: None,
        -1234: None,
    }
    surveys = [
        (typed_id, EXPECTED_DAY, "Closed") for typed_id in [*corrected_ids, 4444, 1235]
    ]
    matches_df = job(
        "mistyped_survey_customers",
        stops=stops,
        surveys=surveys,
        survey_senders=[("T1",)] * len(corrected_ids),
    )
    statuses = (
        dict.fromkeys(corrected_ids, "matched")
        | {5552: "ambiguous"}
        | dict.fromkeys([4445, 2143, -1234], "unmatched")
    )
    assert_same_rows(
        matches_df.select("typed_id", "candidates", "status", "meant_id"),
        [
            *(
                (typed_id, 4, statuses[typed_id], corrected_ids[typed_id])
                for typed_id in corrected_ids
            ),
            (1235, 0, "unmatched", None),
        ],
    )
