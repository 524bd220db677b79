"""Test that streaming jobs match batch results regardless of input order, batch boundaries and restarts."""

from __future__ import annotations

import os
import random
import time
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from routebook import InputError
from routebook.catalog import JOBS
from routebook.run import DEFAULT_RUN, Run
from routebook.schemas import SCHEMAS
from routebook.sinks.set_aside import open_quarantine, open_unnumbered
from routebook.sinks.tables import StoredTable
from routebook.sources.layouts import INVOICES
from routebook.sources.tables import Tables
from routebook.streaming.intake import RECORDS_SCHEMA
from routebook.streaming.spells import buying_spells_feed
from routebook.streaming.worksheet import stream_worksheet
from tests.support.compare import (
    assert_same_rows,
    query,
    run_sql_statement,
    to_sorted_tuples,
)
from tests.support.faults import stopped_at_commit
from tests.support.files import read_exports
from tests.support.tables import (
    EXPECTED_DAY,
    make_arrow_table,
    at,
    add_seq,
    read_rows,
    make_regular_calendar,
    write_tables,
)

STREAMED_TABLES = ("invoices", "surveys", "csv_files")

# Number of tables each job commits to per micro-batch. The failure is injected into the last commit.
COMMITS_PER_BATCH = {
    "stream_worksheet": 1,
    "stream_route_progress": 2,
    "stream_region_lookback": 1,
    "stream_buying_spells": 1,
    "stream_survey_recovery": 2,
    "stream_arrival_monitor": 1,
}

# A job restarted with a later run time must resume from the same tables.
FIRST_RUN_TIMES = {
    "stream_worksheet": "2024-01-30 00:10",
    "stream_route_progress": "2023-12-01 09:00",
    "stream_buying_spells": "2023-12-01 09:00",
}


def write_input_part(
    data_dir: Path, table_name: str, part_index: int, rows: list[tuple]
) -> None:
    partition_dir = data_dir / f"{table_name}.parquet" / f"delivery={part_index}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        partition_dir / f"_part-{part_index}.parquet",
    )
    # Backdate each delivery to 60 days before the previous one to simulate files restored from an archive.
    os.utime(
        partition_dir / f"_part-{part_index}.parquet",
        (time.time() - part_index * 60 * 86_400,) * 2,
    )
    (partition_dir / f"_part-{part_index}.parquet").rename(
        partition_dir / f"part-{part_index}.parquet"
    )


def run_in_three_increments(
    spark, job_name: str, source_dir: str, tmp_path: Path, failing_commit: int
):
    """Run a job after each third of its randomly ordered input arrives, failing the second run mid-batch.

    Jobs in ``FIRST_RUN_TIMES`` use an earlier run time for the first run. The first run's streamed input files
    are then corrupted so that later runs cannot reread them.
    """
    data_dir = tmp_path / "in"
    tables = {table: read_rows(source_dir, table) for table in SCHEMAS}
    for table, rows in tables.items():
        random.Random(0).shuffle(rows)
        if table not in STREAMED_TABLES:
            write_input_part(data_dir, table, 0, rows)

    def run_increment(part_index: int):
        for table in STREAMED_TABLES:
            write_input_part(data_dir, table, part_index, tables[table][part_index::3])
        run_kwargs = (
            {"run": Run(at(FIRST_RUN_TIMES[job_name]))}
            if part_index == 0 and job_name in FIRST_RUN_TIMES
            else {}
        )
        return JOBS[job_name](
            spark, str(data_dir), output_dir=str(tmp_path / "out"), **run_kwargs
        )

    run_increment(0)
    for table in STREAMED_TABLES:
        (data_dir / f"{table}.parquet/delivery=0/part-0.parquet").write_text("spoiled")
    with stopped_at_commit(failing_commit):
        run_increment(1)
    return run_increment(2)


@pytest.mark.parametrize("name", COMMITS_PER_BATCH)
def test_stream_matches_reference_sql(spark, dirty_dir, tmp_path, name):
    result_df = run_in_three_increments(
        spark, name, dirty_dir, tmp_path, COMMITS_PER_BATCH[name]
    )
    assert_same_rows(result_df, run_sql_statement(dirty_dir, name))


def test_invoices_are_deduplicated_across_batches(spark, dirty_dir, tmp_path):
    deduplicated_df = run_in_three_increments(
        spark, "stream_invoice_dedup", dirty_dir, tmp_path, failing_commit=2
    )
    assert_same_rows(
        deduplicated_df.drop("seq"),
        run_sql_statement(dirty_dir, "stream_invoice_dedup").drop_columns("seq"),
    )
    unnumbered_df = open_unnumbered(spark, str(tmp_path / "out/invoice_dedup")).read()
    assert_same_rows(
        unnumbered_df.select("seq"),
        query(dirty_dir, "SELECT seq FROM invoices WHERE invoice_no IS NULL"),
    )


def test_each_file_is_ingested_exactly_once(spark, sample_dir, tmp_path):
    totals_df = run_in_three_increments(
        spark, "stream_file_intake", sample_dir, tmp_path, failing_commit=3
    )
    records, validation_errors = read_exports(
        read_rows(sample_dir, "csv_files"), INVOICES
    )
    rows_by_branch_day = defaultdict(list)
    for branch, _, customer_id, invoice_ts, cases, _ in records:
        rows_by_branch_day[branch, invoice_ts and invoice_ts.date()].append(
            (customer_id, Decimal(str(cases or 0)))
        )
    expected = [
        (
            *key,
            len(rows),
            len({customer_id for customer_id, _ in rows} - {None}),
            float(sum(cases for _, cases in rows)),
        )
        for key, rows in rows_by_branch_day.items()
    ]
    assert_same_rows(totals_df, expected)

    output_dir = str(tmp_path / "out/file_intake")
    invoices_table = StoredTable(
        spark, f"{output_dir}/invoices", RECORDS_SCHEMA, "invoice_day"
    )
    assert_same_rows(invoices_table.read().drop("invoice_day"), records)
    assert_same_rows(open_quarantine(spark, output_dir).read(), validation_errors)


@pytest.mark.parametrize("rewrite_every", [1, 3])
def test_running_stream_merges_buying_sessions_when_late_sale_fills_gap(
    spark, tmp_path, rewrite_every
):
    first_ts = at("2023-11-10")
    middle_ts = at("2023-12-08")
    last_ts = at("2024-01-05")
    write_input_part(
        tmp_path, "invoices", 0, [(1, 7, first_ts, 1.0), (2, 7, last_ts, 1.0)]
    )
    invoices_df = Tables(spark, str(tmp_path)).stream("invoices")
    feed = buying_spells_feed(
        invoices_df, DEFAULT_RUN.time, str(tmp_path / "out"), rewrite_every
    )
    streaming_query = feed.start(interval="200 milliseconds", expire=True)
    try:
        streaming_query.processAllAvailable()
        assert to_sorted_tuples(feed.result()) == [
            (7, first_ts, first_ts, 1, True),
            (7, last_ts, last_ts, 1, False),
        ]
        write_input_part(tmp_path, "invoices", 1, [(3, 7, middle_ts, None)])
        streaming_query.processAllAvailable()
        assert to_sorted_tuples(feed.result()) == [(7, first_ts, last_ts, 3, False)]
    finally:
        streaming_query.stop()


@pytest.mark.parametrize(
    "name", [*FIRST_RUN_TIMES, "stream_survey_recovery", "stream_invoice_dedup"]
)
def test_small_batch_has_bounded_write_amplification(spark, tmp_path, name):
    customer_ids = range(3000)
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    initial_tables = {
        "stops": [
            (customer_id, f"T{customer_id % 500}", 1, 2) for customer_id in customer_ids
        ],
        "invoices": [
            (customer_id, at("2024-01-25"), 1, customer_id)
            for customer_id in customer_ids
        ],
        "surveys": [
            (customer_id, at("2024-01-26"), "Store Closed")
            for customer_id in customer_ids
        ],
        "route_calendar": make_regular_calendar(),
        "territories": [],
    }
    for table, rows in initial_tables.items():
        write_input_part(data_dir, table, 0, add_seq(rows))

    def run_and_count_output_rows() -> int:
        JOBS[name](spark, str(data_dir), output_dir=str(output_dir))
        return sum(
            pq.read_metadata(path).num_rows for path in output_dir.rglob("*.parquet")
        )

    initial_count = run_and_count_output_rows()
    write_input_part(
        data_dir,
        "invoices",
        1,
        [
            (9000 + customer_id, customer_id, EXPECTED_DAY, 2, customer_id)
            for customer_id in range(10)
        ],
    )
    assert (
        initial_count >= 500 and 10 <= run_and_count_output_rows() - initial_count <= 20
    )


def test_buying_sessions_reject_earlier_run_time(spark, dirty_dir, tmp_path):
    invoices_df = Tables(spark, dirty_dir).stream("invoices")
    buying_spells_feed(invoices_df, DEFAULT_RUN.time, str(tmp_path))
    with pytest.raises(InputError, match="cannot go back"):
        buying_spells_feed(invoices_df, EXPECTED_DAY, str(tmp_path))


def test_stream_worksheet_does_not_start_without_calendar_slot(spark, tmp_path):
    with pytest.raises(InputError, match="no row for 2024-01-29"):
        stream_worksheet(
            spark,
            write_tables(tmp_path / "in", route_calendar=[]),
            output_dir=str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()
