"""Builders for small test input tables. All names, numbers and reasons are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from routebook.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
CALENDAR_START = datetime(2023, 8, 14)
EXPECTED_DAY = datetime(2024, 1, 29)

at = datetime.fromisoformat


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build the named input table from tuples, filling missing trailing values with nulls."""
    schema = pa.schema(
        (field.split()[0], _ARROW_TYPES[field.split()[1]])
        for field in SCHEMAS[name].split(", ")
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def add_seq(rows: Sequence[tuple]) -> list[tuple]:
    """Prepend each row's 1-based position as its ``seq`` value."""
    return [(seq, *row) for seq, row in enumerate(rows, 1)]


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except the calendar, which gets a valid default."""
    data_dir.mkdir(parents=True, exist_ok=True)
    tables.setdefault("route_calendar", add_seq(make_regular_calendar()))
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a table from a data directory as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def make_regular_calendar() -> list[tuple]:
    """Build a valid route calendar in which ``EXPECTED_DAY`` is the Monday of phase one."""
    days = {n: CALENDAR_START + timedelta(days=n) for n in range(-7, 200)}
    return [
        (day, f"{day:%A}", ("One", "Two", "Three", "Four")[n // 7 % 4])
        for n, day in days.items()
    ]


def make_dirty_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the five exports with edge-case values and key skew: one customer has a third of the invoices."""
    rng = random.Random(seed)
    customer_ids = [*range(1, 120), 0, -5, 7_000_000_000_001, None]
    territory_codes = [
        "T1",
        "T1",
        "T1",
        "T2",
        "T3",
        "T4",
        "t2",
        "T3 ",
        "Ö5",
        "T9",
        "",
        None,
    ]
    microsecond = timedelta(microseconds=1)
    time_offsets = [
        microsecond,
        timedelta(minutes=30),
        timedelta(hours=8),
        timedelta(hours=8) + microsecond,
        timedelta(hours=14),
    ]
    quantities = [
        1,
        2,
        2,
        3,
        3,
        2.5,
        4,
        -2,
        -3,
        -2.5,
        0,
        -0.0,
        0.004,
        0.125,
        1.015,
        -0.004,
        300,
        None,
        math.nan,
    ]
    reasons = [
        "Store Closed",
        "Overstocked",
        " store\t closed\r\n",
        "FERMÉ",
        "Missed Stop",
        "Completed",
        "N/A",
    ]
    reasons += ["", " ", "none", None, *(f"Other {n}" for n in range(8))]

    def sample_event_time() -> datetime | None:
        day = EXPECTED_DAY + timedelta(
            days=rng.choice([rng.randint(-175, 3)] * 6 + [rng.randint(-8, 2)])
        )
        edge_cases = [
            None,
            at("2000-01-01"),
            at("2099-12-31"),
            at("2023-01-20"),
            at("2023-09-03 00:30"),
            EXPECTED_DAY,
        ]
        return rng.choices(
            [day, day + rng.choice(time_offsets), rng.choice(edge_cases)], [75, 23, 2]
        )[0]

    def sample_arrival_time(event_time: datetime | None) -> datetime | None:
        start = (
            event_time
            if event_time and abs(event_time - EXPECTED_DAY).days < 200
            else EXPECTED_DAY
        )
        return rng.choice(
            [
                None,
                *(
                    start + timedelta(hours=h)
                    for h in (-30, 0, 18, 18, 18, 32, 33.5, 60, 80, 400)
                ),
            ]
        )

    def sample_customer_id(event_time: datetime | None) -> int | None:
        after_churn = event_time and event_time > at("2023-12-01")
        return (
            1
            if rng.random() < 1 / 3
            else rng.choice(
                [*customer_ids[:90], *customer_ids[100 if after_churn else 95 :], 500]
            )
        )

    stops = []
    for customer_id in customer_ids:
        primary_territory = rng.choice(territory_codes)
        weekday = rng.choice([2, 2, 2, 3, 6])
        for _ in range(60 if customer_id in (1, None) else rng.randint(1, 7)):
            slot = rng.choice(
                [
                    (1, weekday),
                    (rng.randint(1, 4), weekday),
                    (rng.randint(1, 4), rng.randint(1, 7)),
                ]
            )
            slot = (
                slot
                if rng.random() < 0.93
                else (rng.choice([0, 1, 5, None]), rng.choice([0, 2, 8, None]))
            )
            name = rng.choice(
                ['Café "Nord", Ltd.', " spaced ", "back\\slash", "N/A", "", None]
            )
            details = (
                rng.choice([1, 2, 3, 4, None]),
                name,
                rng.choice(["kiosk", "bar", "", None]),
            )
            notes = rng.choice([None, "two\nlines", "cr\r\nlf 🚚", "#1"])
            stops.append(
                (
                    customer_id,
                    (
                        primary_territory
                        if rng.random() < 0.97
                        else rng.choice(territory_codes)
                    ),
                    *slot,
                    *details,
                    notes,
                )
            )

    invoices = []
    for event_time in (sample_event_time() for _ in range(3000)):
        invoice_number = rng.choice(
            [None, 7, *(rng.randint(-50, 2500) * 1000 for _ in range(18))]
        )
        invoices.append(
            (
                sample_customer_id(event_time),
                event_time,
                rng.choice(quantities),
                invoice_number,
                sample_arrival_time(event_time),
            )
        )
    stops.append((300, "T2", 1, 2))
    invoices += [
        (300, CALENDAR_START + timedelta(days=3 + 7 * week), 5, week)
        for week in range(8)
    ]

    surveys = []
    for event_time in (
        sample_event_time() if rng.random() < 0.94 else EXPECTED_DAY
        for _ in range(1200)
    ):
        surveys.append(
            (
                rng.choice([*customer_ids, 600]),
                event_time,
                rng.choice(reasons),
                sample_arrival_time(event_time),
            )
        )

    calendar = [
        row
        for row in make_regular_calendar()
        if row[0] not in (at("2023-10-04"), at("2024-02-07"))
    ]
    bad_calendar_rows = [
        (at("2023-09-05"), "Monday", "Four"),
        (at("2023-11-01"), "Wednesday ", "Four"),
    ]
    bad_calendar_rows += [
        (at("2023-11-02"), "Thursday", None),
        (at("2024-01-29 06:00"), "Friday", "Two"),
        (None, "Monday", "One"),
    ]
    territories = [
        ("T1", "North", "N1"),
        ("T2", "Côte, Sud", None),
        ("T2", "North", "N2"),
        ("T3", None, "X"),
    ]
    territories += [
        ("T4", "", ""),
        ("T4", None, None),
        ("Ö5", "North", "N1"),
        (None, "Unassigned", None),
    ]

    def add_duplicates_and_random_seq(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 20)
        return [
            (seq, *row)
            for seq, row in zip(rng.sample(range(-1000, 10**12), len(rows)), rows)
        ]

    tables = {
        "stops": add_duplicates_and_random_seq(stops),
        "invoices": add_duplicates_and_random_seq(invoices),
        "surveys": add_duplicates_and_random_seq(surveys),
        "territories": add_seq(
            [*territories, ("T8", "North", "N1"), ("t1", "North", "N1")]
        )[::-1],
        "route_calendar": add_seq(
            [*bad_calendar_rows, *calendar, (EXPECTED_DAY, "Monday", "Two")]
        )[::-1],
    }
    return tables | {
        "survey_senders": [
            (seq, rng.choice(territory_codes)) for seq, *_ in tables["surveys"][50:]
        ]
    }
