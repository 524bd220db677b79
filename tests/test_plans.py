"""Test the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.catalog import JOBS
from routebook.operators.sales import recent_invoices
from routebook.operators.schedule import with_customer, with_region
from routebook.operators.skew import KeyFilter
from routebook.run import DEFAULT_RUN
from routebook.sources.csv_records import parse_and_validate_records
from routebook.sources.files import get_validation_errors
from routebook.sources.layouts import INVOICES
from routebook.sources.tables import Tables
from tests.support.compare import to_sorted_tuples


@pytest.fixture(autouse=True)
def whole_plans(configure, as_on_a_cluster):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def test_worksheet_scans_each_table_once_with_predicate_pushdown(spark, dirty_dir):
    plan = get_physical_plan(JOBS["stop_worksheet"](spark, dirty_dir))
    [invoices_scan], [stops_scan], [surveys_scan] = (
        find_file_scans(plan, table) for table in ("invoices", "stops", "surveys")
    )
    assert (
        "GreaterThanOrEqual(invoice_ts,2024-01-24T08:00)" in invoices_scan
        and "received_ts" not in invoices_scan
    )
    assert "EqualTo(phase,1)" in stops_scan and "EqualTo(day_of_week,2)" in stops_scan
    assert "EqualTo(survey_ts,2024-01-29T00:00)" in surveys_scan
    assert plan.count("Exchange hashpartitioning(customer_id") == 1
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian|Window|rangepartitioning|Broadcast", plan
    )


def test_date_filters_prune_invoice_partitions(spark, dirty_dir, tmp_path):
    invoices_df = Tables(spark, dirty_dir).invoices.where("invoice_ts > '2024-01-20'")
    dated_df = invoices_df.withColumn("invoice_day", F.col("invoice_ts").cast("date"))
    dated_df.write.partitionBy("invoice_day").parquet(f"{tmp_path}/invoices.parquet")
    recent_df = recent_invoices(Tables(spark, str(tmp_path)).invoices, DEFAULT_RUN)
    assert re.search(
        r"PartitionFilters: \[[^]]*invoice_day#\d+ >= 2024-01-24",
        get_physical_plan(recent_df),
    )
    assert to_sorted_tuples(recent_df.select("seq")) == to_sorted_tuples(
        recent_invoices(invoices_df, DEFAULT_RUN).select("seq")
    )

    cycle = DEFAULT_RUN.cycle(-1)
    cycle_df = cycle.rows_of(Tables(spark, str(tmp_path)).invoices, "invoice_ts")
    assert re.search(
        r"PartitionFilters: \[[^]]*invoice_day#\d+ <= 2024-01-28",
        get_physical_plan(cycle_df),
    )
    assert to_sorted_tuples(cycle_df.select("seq")) == to_sorted_tuples(
        cycle.rows_of(invoices_df, "invoice_ts").select("seq")
    )


@pytest.mark.parametrize("name", ["lost_cases_estimate", "route_volume_forecast"])
def test_reports_read_only_required_tables_and_columns(spark, dirty_dir, name):
    plan = get_physical_plan(JOBS[name](spark, dirty_dir))
    assert not find_file_scans(plan, "surveys") and not find_file_scans(
        plan, "territories"
    )
    assert not re.search("notes|customer_name|channel", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, dirty_dir, monkeypatch):
    # Checkpointing would truncate the lineage and hide the top-N step from the plan.
    monkeypatch.setattr("routebook.plans.daily.follow_up.materialize", lambda df: df)
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(JOBS["follow_up_list"](spark, dirty_dir)),
    )


def test_filtering_validation_errors_does_not_repeat_parsing(spark, dirty_dir):
    validated_df = parse_and_validate_records(
        Tables(spark, dirty_dir).csv_files, INVOICES
    )
    assert get_physical_plan(get_validation_errors(validated_df)).count(
        "regexp_extract_all"
    ) == get_physical_plan(validated_df).count("regexp_extract_all")


def test_branch_files_are_scanned_once(spark, dirty_dir):
    plan = get_physical_plan(JOBS["branch_preflight"](spark, dirty_dir))
    for table, content_col in (
        ("csv_files", "file_text"),
        ("workbook_files", "file_bytes"),
    ):
        assert sum(content_col in scan for scan in find_file_scans(plan, table)) == 1


def test_key_filter_restricts_table_to_batch_keys_without_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    filtered_df = KeyFilter(spark.range(10), "id").narrow(spark.range(100_000))
    assert filtered_df.count() == 10 and "hashpartitioning" not in get_physical_plan(
        filtered_df
    )


def test_customers_are_broadcast_only_below_size_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    export_df = spark.range(600_000).selectExpr(
        "id AS seq", "if(id % 3 = 0, 0, id % 1000) AS customer_id"
    )
    for name_length, join_pattern in (
        (10, "BroadcastHashJoin"),
        (100_000, r"ShuffledHashJoin .*_salt"),
    ):
        customers_df = spark.range(1000).selectExpr(
            "id AS customer_id", f"lpad(id, {name_length}, 'x') AS name"
        )
        assert re.search(
            join_pattern, get_physical_plan(with_customer(export_df, customers_df))
        )


def test_per_customer_window_does_not_shuffle_visits(spark, dirty_dir):
    for name in ("unserved_streaks", "customer_service_card"):
        plan_above_join, _, _ = get_physical_plan(
            JOBS[name](spark, dirty_dir)
        ).partition("BroadcastHashJoin [phase")
        assert "Window" in plan_above_join and "Exchange" not in plan_above_join


def test_aqe_splits_skewed_territory_when_lookup_is_too_large_to_broadcast(
    spark, dirty_dir, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    territory = F.when(F.col("id") % 3 == 0, "T1").otherwise(
        (F.col("id") % 5000).cast("string")
    )
    joined_df = with_region(
        spark.range(90_000).withColumn("territory", territory),
        Tables(spark, dirty_dir).territories,
    )
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_customer_id_typo_candidates_are_on_streamed_side_of_join(
    spark, dirty_dir, configure
):
    for threshold in ("-1", "1g"):
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        plan = get_physical_plan(JOBS["mistyped_survey_customers"](spark, dirty_dir))
        [join_node] = re.findall(r"\w+Join \[territory[^]]*customer_id.*", plan)
        assert re.match(r"ShuffledHashJoin .*BuildRight", join_node)
