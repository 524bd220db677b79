"""Test stored tables and the jobs that must be able to resume after a failure."""

from __future__ import annotations

import re
import uuid
from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest

from routebook import InputError
from routebook.folders import Journal
from routebook.plans.daily.landing import land, land_exports_by_day
from routebook.plans.daily.worksheet import stop_worksheet
from routebook.plans.history.backfill import backfill
from routebook.plans.history.upsert import open_history, worksheet_history_upsert
from routebook.plans.invoices.ledger import Ledger, invoice_ledger_merge
from routebook.run import DEFAULT_RUN, Period, Run
from routebook.schemas import SCHEMAS, TIMESTAMP_COLUMNS
from routebook.sinks.tables import StoredTable, batch_label
from routebook.sources.tables import Tables
from routebook.workspace import materialize, resolve_output_dir, get_shared_dir
from tests.support.compare import (
    assert_same_rows,
    query,
    run_sql_statement,
    to_sorted_tuples,
)
from tests.support.faults import stopped_at_commit
from tests.support.tables import CALENDAR_START, at, read_rows, write_tables


def test_commits_append_replace_and_upsert(spark, tmp_path):
    schema = "key string, value int, part int"

    def make_df(*rows):
        return spark.createDataFrame(list(rows), schema)

    table = StoredTable(spark, str(tmp_path), schema, "part")
    assert table.read().dtypes == make_df().dtypes and table.read().isEmpty()

    table.commit(
        make_df(("a", 1, 1), (None, 1, None), ("b", 1, None), ("c", 1, -3)),
        label="first",
    )
    table.commit(make_df(("never", 0, 1)), label="first")
    snapshot_df = table.read()
    unchanged_dirs = table.folders(["1"])
    table.upsert(make_df((None, 2, None), ("d", 2, 4)), ["key"])
    table.commit(make_df(("e", 3, 4)), replacing=["-3"], label="last")

    reopened = StoredTable(spark, str(tmp_path), schema, "part")
    assert to_sorted_tuples(reopened.read()) == [
        (None, 2, None),
        ("a", 1, 1),
        ("b", 1, None),
        ("d", 2, 4),
        ("e", 3, 4),
    ]
    assert to_sorted_tuples(reopened.read(label="last")) == [("e", 3, 4)]
    assert reopened.folders(["1"]) == unchanged_dirs
    assert snapshot_df.count() == 4


def test_long_running_stream_compacts_directories_and_prunes_labels(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint, part int", "part")
    for row_id, label in enumerate(["seed", *map(batch_label, range(66))]):
        table.commit(spark.sql(f"SELECT {row_id} AS id, 1 AS part"), label=label)
    assert table.labels == {"seed", batch_label(65)}
    assert len(table.folders()) == 4
    assert to_sorted_tuples(table.read()) == [(row_id, 1) for row_id in range(67)]
    assert to_sorted_tuples(table.read(label=batch_label(65))) == [(66, 1)]


def test_accumulate_compacts_periodically_and_expire_keeps_previous_run_directories(
    spark, tmp_path
):
    def sum_by_partition(df):
        return df.groupBy("part").sum("id").toDF("part", "id")

    single_row_df = spark.sql("SELECT 1 AS id, 1 AS part")
    StoredTable(spark, str(tmp_path), "id bigint, part int", "part").commit(
        single_row_df
    )
    table = StoredTable(spark, str(tmp_path), "id bigint, part int", "part")
    previous_run_dirs = table.folders()
    for batch_id in (0, 1, 1, 2):
        table.accumulate(
            single_row_df, sum_by_partition, batch_label(batch_id), rewrite_every=3
        )
    table.expire()
    assert to_sorted_tuples(table.read()) == [(1, 1), (3, 1)]
    assert set(map(str, tmp_path.glob("commit=*/part=1"))) == {
        *previous_run_dirs,
        *table.folders(),
    }


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        StoredTable(spark, str(tmp_path), "id bigint, part int", "part")
        for _ in range(2)
    )
    df = spark.range(1).selectExpr("id", "1 AS part")
    first_writer.commit(df)
    with pytest.raises(FileExistsError):
        second_writer.commit(df)


def test_backfill_resumes_after_failure_and_reports_skipped_days(
    spark, dirty_dir, tmp_path
):
    def run_backfill():
        return backfill(
            Tables(spark, dirty_dir),
            DEFAULT_RUN.history,
            str(tmp_path),
            DEFAULT_RUN,
            days_per_commit=100,
        )

    with stopped_at_commit(2):
        run_backfill()
    resumed = run_backfill()
    assert resumed.skipped == {
        "2023-10-04": "no_calendar_day",
        "2023-11-01": "unknown_word",
        "2023-11-02": "unknown_word",
    }
    assert (
        Journal(spark, f"{tmp_path}/worksheet_backfill/_skipped").latest()[1]
        == resumed.skipped
    )
    assert len(resumed.replayed) == 121 - 3 - 100
    assert_same_rows(
        resumed.table.read(), run_sql_statement(dirty_dir, "worksheet_backfill")
    )
    assert run_backfill().replayed == []


def test_backfill_overwrites_only_the_reprocessed_day(spark, dirty_dir, tmp_path):
    friday = date(2024, 1, 12)
    monday = date(2024, 1, 15)
    tuesday = date(2024, 1, 16)
    output_dir = str(tmp_path / "out")
    empty_tables = Tables(spark, write_tables(tmp_path / "nobody"))
    backfill(Tables(spark, dirty_dir), Period(friday, tuesday), output_dir, DEFAULT_RUN)
    table = backfill(
        empty_tables, Period(monday, monday), output_dir, DEFAULT_RUN, replace=True
    ).table
    expected = [
        row
        for row in to_sorted_tuples(run_sql_statement(dirty_dir, "worksheet_backfill"))
        if row[0] in (friday, tuesday)
    ]
    assert_same_rows(table.read(), expected)


def test_backfill_clears_day_without_calendar_slot_and_rejects_changed_settings(
    spark, dirty_dir, tmp_path
):
    period = Period(date(2024, 1, 15), date(2024, 1, 15))
    output_dir = str(tmp_path / "out")
    assert (
        not backfill(Tables(spark, dirty_dir), period, output_dir, DEFAULT_RUN)
        .table.read()
        .isEmpty()
    )
    with pytest.raises(InputError, match="lookback of 6 days"):
        backfill(
            Tables(spark, dirty_dir),
            period,
            output_dir,
            Run(DEFAULT_RUN.time, lookback_days=3),
        )
    tables_without_calendar = Tables(
        spark, write_tables(tmp_path / "in", route_calendar=[])
    )
    assert (
        backfill(tables_without_calendar, period, output_dir, DEFAULT_RUN, replace=True)
        .table.read()
        .isEmpty()
    )


def test_history_stays_readable_after_failure_and_upsert_is_idempotent(
    spark, dirty_dir, tmp_path
):
    output_dir = str(tmp_path)
    expected = run_sql_statement(dirty_dir, "worksheet_history_upsert")
    with stopped_at_commit(2):
        worksheet_history_upsert(spark, dirty_dir, output_dir=output_dir)
    friday_rows = [
        row for row in expected.to_pylist() if row["expected_day"] == date(2024, 1, 26)
    ]
    first_run_outcomes = [
        (row["customer_id"], row["first_outcome"]) for row in friday_rows
    ]
    assert_same_rows(
        open_history(spark, output_dir).read().select("customer_id", "outcome"),
        first_run_outcomes,
    )

    assert expected["outcome"] != expected["first_outcome"]
    for _ in range(2):
        assert_same_rows(
            worksheet_history_upsert(spark, dirty_dir, output_dir=output_dir), expected
        )


def test_ledger_resumes_after_failure_and_applies_each_load_once(
    spark, dirty_dir, tmp_path
):
    output_dir = str(tmp_path)
    with stopped_at_commit(4):
        invoice_ledger_merge(spark, dirty_dir, output_dir=output_dir)
    for _ in range(2):
        ledger_df = invoice_ledger_merge(spark, dirty_dir, output_dir=output_dir)
        assert_same_rows(
            ledger_df, run_sql_statement(dirty_dir, "invoice_ledger_merge")
        )
    expected_unnumbered = query(
        dirty_dir, "SELECT seq FROM invoices WHERE invoice_no IS NULL"
    )
    assert_same_rows(
        Ledger(spark, output_dir).unnumbered.read().select("seq"), expected_unnumbered
    )


def test_ledger_is_independent_of_load_order_and_batching(spark, dirty_dir, tmp_path):
    ledger = Ledger(spark, str(tmp_path), block_size=400_000)
    invoices_df = Tables(spark, dirty_dir).invoices
    for load_index in (2, 0, 1):
        ledger.apply(invoices_df.where(f"pmod(seq, 3) = {load_index}"))
    assert_same_rows(
        ledger.current.read().drop("bucket"),
        run_sql_statement(dirty_dir, "invoice_ledger_merge"),
    )

    dirs_before = set(ledger.current.folders())
    ledger.apply(invoices_df)
    assert set(ledger.current.folders()) == dirs_before
    ledger.apply(
        invoices_df.where("invoice_no = 7").withColumn("seq", invoices_df.seq + 10**13)
    )
    assert (
        len(dirs_before) > 5 and len(dirs_before - set(ledger.current.folders())) == 1
    )


def test_ledger_merges_later_exports(spark, tmp_path):
    original = (1, 5, at("2024-01-26"), 3.0, 70, at("2024-01-29 18:00"))
    unchanged = (2, 6, CALENDAR_START, 1.0, 71, None)
    correction = (3, 5, at("2024-01-25"), 4.0, 70, at("2024-01-30 18:00"))
    new = (4, 7, CALENDAR_START, 2.0, 72, CALENDAR_START)
    exports = {
        "2024-01-30": [original, unchanged],
        "2024-01-31": [original, unchanged, correction],
        "2024-03-01": [unchanged, new],
    }
    for day, invoices in exports.items():
        data_dir = write_tables(tmp_path / day, invoices=invoices)
        ledger_df = invoice_ledger_merge(
            spark, data_dir, run=Run(at(day)), output_dir=str(tmp_path / "out")
        )
    current_df = ledger_df.select("invoice_no", "seq", "total_cases", "versions")
    assert_same_rows(current_df, [(70, 3, 4.0, 2), (71, 2, 1.0, 1), (72, 4, 2.0, 1)])


def count_shuffled_rows(spark, action) -> int:
    """Run ``action`` and return the total number of shuffle records written by its tasks."""
    scala_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    tag = uuid.uuid4().hex
    scala_context.addJobTag(tag)
    try:
        action()
    finally:
        scala_context.removeJobTag(tag)
    scala_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, scala_context.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        scala_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def test_load_is_shuffled_once_for_log_and_once_for_ledger(
    spark, tmp_path, as_on_a_cluster
):
    ledger = Ledger(spark, str(tmp_path), block_size=500)
    load_size = 2000
    for day in (1, 2):
        timestamp_sql = f"timestamp_ntz '2024-01-0{day}'"
        load_df = spark.range(load_size).selectExpr(
            f"id + {day * load_size}", "id", timestamp_sql, "1D", "id", timestamp_sql
        )
        load_df = load_df.toDF(
            "seq",
            "customer_id",
            "invoice_ts",
            "total_cases",
            "invoice_no",
            "received_ts",
        )
        min_shuffled_rows = 2 * load_size + ledger.current.read().count()
        assert (
            min_shuffled_rows
            <= count_shuffled_rows(spark, partial(ledger.apply, load_df))
            < min_shuffled_rows + load_size // 4
        )
    assert to_sorted_tuples(ledger.current.read().groupBy("versions").count()) == [
        (2, load_size)
    ]


def test_ledger_counts_all_versions_of_skewed_invoice_number(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    timestamp_sql = "timestamp_ntz '2024-01-01'"
    load_df = spark.range(150_000).selectExpr(
        "id", "id", timestamp_sql, "1D", "least(id, 2)", timestamp_sql
    )
    ledger.apply(
        load_df.toDF(
            "seq",
            "customer_id",
            "invoice_ts",
            "total_cases",
            "invoice_no",
            "received_ts",
        )
    )
    current_df = ledger.current.read().select("invoice_no", "seq", "versions")
    assert_same_rows(current_df, [(0, 0, 1), (1, 1, 1), (2, 149_999, 149_998)])


def test_rows_with_null_or_extreme_values_are_detected_as_duplicates(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), "id bigint, stamp timestamp_ntz, part int", "part"
    )
    rows = [
        (None, None, 1),
        (-(2**63), "-0044-03-15 00:00:00.000001", 1),
        (2**63 - 1, "20024-01-01", 1),
    ]
    df = spark.createDataFrame(rows, "id bigint, stamp string, part int")
    df = df.withColumn("stamp", df.stamp.cast("timestamp_ntz"))
    table.add_unseen(df)
    for duplicates_df in (df, df.where("id IS NULL"), df.where("id < 0")):
        assert table.unseen(duplicates_df, df.columns).isEmpty()


def test_landing_resumes_and_worksheet_reads_only_lookback_partitions(
    spark, dirty_dir, tmp_path
):
    tables = {name: read_rows(dirty_dir, name) for name in SCHEMAS}
    for name in TIMESTAMP_COLUMNS:
        tables[name] = [
            row for row in tables[name] if row[2] is None or row[2] >= at("2024-01-20")
        ]
    data_dir = write_tables(tmp_path / "in", **tables)
    store_dir = tmp_path / "store"
    with stopped_at_commit(3):
        land_exports_by_day(spark, data_dir, output_dir=str(store_dir))
    totals_df = land_exports_by_day(spark, data_dir, output_dir=str(store_dir))
    assert_same_rows(totals_df, run_sql_statement(data_dir, "land_exports_by_day"))

    files_before = set(store_dir.rglob("*.parquet"))
    later_export_dir = write_tables(
        tmp_path / "later",
        invoices=[*tables["invoices"], (-5000, 1, at("2024-01-21"), 1.0)],
    )
    land(Tables(spark, later_export_dir).invoices, "invoices", str(store_dir))
    assert [
        path.parent.name for path in set(store_dir.rglob("*.parquet")) ^ files_before
    ] == ["invoice_day=2024-01-21"]

    worksheet_df = stop_worksheet(spark, data_dir, store_dir=str(store_dir))
    assert (
        min(re.findall(r"_day=([\d-]+)", " ".join(worksheet_df.inputFiles())))
        == "2024-01-24"
    )
    assert_same_rows(worksheet_df, run_sql_statement(data_dir, "stop_worksheet"))


def test_intermediate_results_use_session_checkpoint_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_output_dir(spark, None).startswith(shared_dir)
    assert materialize(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
