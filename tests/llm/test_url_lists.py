"""Tests that captures are classified by the list entries valid at fetch time. All hosts and lists are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from routebook.llm.url_lists import classify_captures, build_validity_intervals
from tests.support.compare import assert_same_rows, to_sorted_tuples

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, listed_at timestamp_ntz"
)
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(offset: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=offset)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("ads", "a.test", "block", day(0)),
        ("ads", "A.test/", "allow", day(0.5)),
        ("ads", "*.a.test", "remove", day(400)),
        ("ads", "a.test", "remove", day(500)),
        ("ads", "a.test", " Block", day(500)),
        ("ads", "a.test", "block", day(500)),
        (None, "https://b.test/X//y/", "block", None),
        ("ads", None, "block", day(0)),
        ("ads", "a.test", "shrug", day(1)),
        ("ads", "a.test", None, day(1)),
    ]
    assert to_sorted_tuples(
        build_validity_intervals(spark.createDataFrame(entries, ENTRIES_SCHEMA))
    ) == [
        ("", "b.test/X/y", "block", None, None),
        ("ads", "a.test", "allow", day(0.5), day(400)),
        ("ads", "a.test", "block", day(0), day(0.5)),
        ("ads", "a.test", "block", day(500), None),
    ]


def test_classifies_url_variants_and_edge_cases(spark):
    entries = [
        ("x", "bad.test", "block", day(1)),
        ("x", "bad.test/ok", "allow", day(1)),
        ("x", "[::1]", "block", None),
    ]
    expected = [
        ("http://bad.test", day(1), "blocked"),
        ("http://bad.test", day(1), "blocked"),
        ("http://bad.test", day(1) - timedelta(microseconds=1), "unlisted"),
        ("http://bad.test", None, "blocked"),
        (" HTTPS://name:word@WWW.Bad.Test.:8080/okay?x=/ok ", day(2), "blocked"),
        ("//bad.test//ok/deep#part", day(2), "allowed"),
        ("bad.test/OK", day(2), "blocked"),
        ("http://" + "a." * 20_000 + "bad.test/ok" + "/b" * 20_000, day(2), "allowed"),
        ("http://notbad.test/bad.test?u=x@bad.test", day(2), "unlisted"),
        ("http://bad.test@good.test/", day(2), "unlisted"),
        ("http://[::1]:80/", day(-9000), "blocked"),
        *((url, day(2), "invalid") for url in (None, "", "file:///x", "/path")),
    ]
    captures_df = spark.createDataFrame([row[:2] for row in expected], CAPTURES_SCHEMA)
    captures_df = captures_df.withColumns(
        {"host": F.lit("mine"), "entry": F.lit("mine"), "verdict": F.lit(0)}
    )
    entries_df = spark.createDataFrame(entries, ENTRIES_SCHEMA)
    classified_df = classify_captures(captures_df, entries_df)
    assert classified_df.columns == [
        *captures_df.columns,
        "list_name",
        "pattern",
        "listed_at",
    ]
    assert_same_rows(
        classified_df.where("host = 'mine'").select("url", "fetched_at", "verdict"),
        expected,
    )
    assert {
        row.verdict
        for row in classify_captures(captures_df, entries_df.limit(0)).collect()
    } == {"unlisted", "invalid"}
    assert classify_captures(captures_df.limit(0), entries_df).isEmpty()


def test_verdicts_match_replay_of_list_history(spark, as_on_a_cluster):
    rng = random.Random(0)
    hosts = ["test", "a.test", "b.a.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    actions = ["remove", "allow", "block"]

    def sample_url_event() -> tuple[str, str, datetime]:
        return rng.choice(hosts), rng.choice(paths), day(rng.randrange(400) / 4)

    entries = [
        (rng.choice("xy"), *sample_url_event(), rng.choices(actions, [6, 1, 1])[0])
        for _ in range(400)
    ]
    captures = [sample_url_event() for _ in range(500)]
    expected = []
    for host, path, fetched_at in captures:
        history = sorted(
            (e for e in entries if e[3] <= fetched_at),
            key=lambda e: (e[3], actions.index(e[4])),
        )
        active_entries = [
            e
            for e in {entry[:3]: entry for entry in history}.values()
            if e[4] != "remove"
        ]
        matches = [
            e
            for e in active_entries
            if f".{host}".endswith(f".{e[1]}") and f"{path}/".startswith(f"{e[2]}/")
        ]
        best = min(
            matches,
            key=lambda e: (-len(e[1]), -len(e[2]), e[4] == "allow", e[0]),
            default=None,
        )
        decision = (
            (f"{best[4]}ed", best[0], best[1] + best[2], best[3])
            if best
            else ("unlisted", None, None, None)
        )
        expected.append((f"http://{host}{path}", fetched_at, *decision))

    entries_df = spark.createDataFrame(
        [(e[0], e[1] + e[2], e[4], e[3]) for e in entries], ENTRIES_SCHEMA
    )
    classified_df = classify_captures(
        spark.createDataFrame([row[:2] for row in expected], CAPTURES_SCHEMA),
        entries_df,
        slice_days=7,
    )
    assert_same_rows(classified_df, expected)
