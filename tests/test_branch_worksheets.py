"""Tests for branch preflight checks and the daily branch worksheet job."""

from __future__ import annotations

from collections import defaultdict

from routebook.functions.slots import DAY_NAMES, PHASE_NAMES
from routebook.plans.branches.worksheets import (
    branch_preflight,
    branch_worksheets,
    worksheets_from_branch_folders,
)
from routebook.run import DEFAULT_RUN
from routebook.sources.files import get_valid_records
from routebook.sources.layouts import CALENDAR, CSV_LAYOUTS, TERRITORIES
from routebook.sources.tables import Tables
from routebook.sources.workbooks import parse_and_validate_workbooks
from tests.support.compare import assert_same_rows, run_sql_statement, to_sorted_tuples
from tests.support.files import (
    read_csv_parts,
    make_file_tables,
    make_valid_branch,
    read_exports,
    read_sheet,
    workbook,
    write_files,
)
from tests.support.tables import EXPECTED_DAY, at, read_rows, write_tables

STOPS_HEADER = "Customer ID,Territory,Phase,Day Of Week\n"


def calendar(*rows) -> dict[str, bytes]:
    return {"config/phases.xlsx": workbook([["Date", "Day Of Week", "Phase"], *rows])}


def test_preflight_reports_highest_priority_error_per_branch(spark, tmp_path):
    # Injected errors are cumulative: each override is applied on top of the previous ones.
    overrides_by_status = {
        "ok": {
            "Copy of Stops_Report.csv": "",
            "Invoices_Report.csv": "Customer ID,Date,Total Cases\nN/A\n",
        },
        "unknown_word": calendar(
            [EXPECTED_DAY, "Monday", "one"], [EXPECTED_DAY, "Monday", "One"]
        ),
        "no_calendar_day": calendar(
            [at("2024-01-29 06:00"), "Monday", "One"], ["2024-01-29", "Monday", "One"]
        ),
        "bad_record": {"Stops_Report.csv": f"{STOPS_HEADER}1,R1,1,2147483648\n"},
        "missing_column": {"config/region lookup.xlsx": workbook([["territory"]])},
        "unreadable_file": {"Invoices_Report.csv": "\n"},
        "missing_file": {"No_Sale_Survey.csv": None},
    }
    files_by_branch = {"strays": {"notes.csv": "x"}}
    files = make_valid_branch()
    for status, overrides in overrides_by_status.items():
        files_by_branch[status] = files = files | overrides
    tables = make_file_tables(files_by_branch)
    tables["csv_files"].append(("Stops_Report.csv", STOPS_HEADER))

    expected = [
        (status, status, 5, None, None)
        for status in overrides_by_status
        if status not in ("ok", "missing_file")
    ]
    expected += [("ok", "ok", 5, 1, 2), ("missing_file", "missing_file", 4, None, None)]
    expected += [("strays", "missing_file", 0, None, None)]
    assert_same_rows(
        branch_preflight(spark, write_tables(tmp_path, **tables)), expected
    )


def reference_branch_status(files: dict[str, str | bytes]) -> str:
    """Compute a branch's expected preflight status without Spark, from file contents keyed by name."""
    if any(
        layout.file_name not in files
        for layout in (*CSV_LAYOUTS, CALENDAR, TERRITORIES)
    ):
        return "missing_file"
    exports = [
        (f"branch/{layout.file_name}", files[layout.file_name])
        for layout in CSV_LAYOUTS
    ]
    error_types = {
        error[2] for layout in CSV_LAYOUTS for error in read_exports(exports, layout)[1]
    }
    calendar_rows, territory_rows = (
        list(read_sheet(files[layout.file_name]).values())
        for layout in (CALENDAR, TERRITORIES)
    )
    if "empty_file" in error_types or not calendar_rows or not territory_rows:
        return "unreadable_file"
    has_headers = {"Date", "Day Of Week", "Phase"} <= set(
        calendar_rows[0]
    ) and "Territory" in territory_rows[0]
    if "missing_column" in error_types or not has_headers:
        return "missing_column"
    if error_types:
        return "bad_record"
    day_row = next((row for row in calendar_rows if row["Date"] == EXPECTED_DAY), None)
    if day_row is None:
        return "no_calendar_day"
    return (
        "ok"
        if day_row["Day Of Week"] in DAY_NAMES and day_row["Phase"] in PHASE_NAMES
        else "unknown_word"
    )


def test_preflight_matches_reference_on_sample_data(spark, sample_dir):
    files_by_branch = defaultdict(dict)
    for path, content in read_rows(sample_dir, "csv_files") + read_rows(
        sample_dir, "workbook_files"
    ):
        branch, _, file_name = path.partition("/")
        files_by_branch[branch][file_name] = content
    expected = [
        (branch, reference_branch_status(files))
        for branch, files in files_by_branch.items()
    ]
    assert_same_rows(
        branch_preflight(spark, sample_dir).select("branch", "status"), expected
    )


def test_branch_worksheets_match_per_branch_sql_reference(spark, sample_dir, tmp_path):
    files = read_rows(sample_dir, "csv_files")
    workbooks_df = Tables(spark, sample_dir).workbook_files
    tables = {layout.table: read_exports(files, layout)[0] for layout in CSV_LAYOUTS}
    tables["stops"] = [(*row[:-1], None, row[-1]) for row in tables["stops"]]
    tables["invoices"] = [row[:-1] for row in tables["invoices"]]
    tables |= {
        layout.table: to_sorted_tuples(
            get_valid_records(parse_and_validate_workbooks(workbooks_df, layout))
        )
        for layout in (CALENDAR, TERRITORIES)
    }

    expected = []
    for branch, status, *_ in to_sorted_tuples(branch_preflight(spark, sample_dir)):
        if status == "ok":
            branch_tables = {
                name: [row[1:] for row in rows if row[0] == branch]
                for name, rows in tables.items()
            }
            worksheet = run_sql_statement(
                write_tables(tmp_path / branch, **branch_tables), "stop_worksheet"
            )
            expected += [
                (branch, *row)
                for row in to_sorted_tuples(
                    worksheet.drop_columns(["stop_no", "channel", "notes"])
                )
            ]
    assert len(expected) > 100
    assert_same_rows(branch_worksheets(spark, sample_dir), expected)


def test_rerun_overwrites_worksheets_only_for_valid_branches(spark, tmp_path):
    input_dir = tmp_path / "all branches"
    output_dir = tmp_path / "out"

    def run_job() -> tuple[list, dict]:
        status_df = worksheets_from_branch_folders(
            spark, str(input_dir), run=DEFAULT_RUN, output_dir=str(output_dir)
        )
        partition_dirs = (output_dir / "Stops_Worksheet.csv").glob("branch=*")
        return to_sorted_tuples(status_df.select("branch", "status")), {
            path.name: read_csv_parts(path) for path in partition_dirs
        }

    for branch in ("a", "b", "c d"):
        write_files(input_dir / branch, make_valid_branch())
    statuses, before = run_job()
    assert statuses == [("a", "ok"), ("b", "ok"), ("c d", "ok")]
    [[header, *records]] = before["branch=a"]
    assert [
        (record[0], record[header.index("Last Sale Date")], record[-1])
        for record in [header, *records]
    ] == [
        ("Customer ID", "Last Sale Date", "Survey Results"),
        ("3", "No Sale Last 6 Days", "Missed Stop"),
        ("1", "2024-01-29 00:00:00", "Completed"),
        ("2", "No Sale Last 6 Days", "Store Closed"),
    ]

    write_files(input_dir / "a", {"Stops_Report.csv": STOPS_HEADER})
    write_files(
        input_dir / "b",
        {
            "Stops_Report.csv": f"{STOPS_HEADER}9,R1,1,2\n",
            "Invoices_Report.csv": b"\xff\xfe",
        },
    )
    statuses, after = run_job()
    assert statuses == [("a", "ok"), ("b", "missing_column"), ("c d", "ok")]
    assert after == before | {"branch=a": [[header]]}


def test_reports_status_per_branch_directory_with_escaped_output_path(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    (input_dir / "empty").mkdir(parents=True)
    write_files(input_dir, {"stray.txt": "no branch"})
    write_files(input_dir / "blank", dict.fromkeys(make_valid_branch(), ""))
    write_files(
        input_dir / "one blank", make_valid_branch() | {"Invoices_Report.csv": ""}
    )
    for branch in ("_b", "Köln"):
        write_files(input_dir / branch, make_valid_branch())
    status_df = worksheets_from_branch_folders(
        spark, str(input_dir), run=DEFAULT_RUN, output_dir=str(output_dir)
    )
    assert to_sorted_tuples(status_df.select("branch", "status")) == [
        ("Köln", "ok"),
        ("_b", "ok"),
        ("blank", "unreadable_file"),
        ("empty", "missing_file"),
        ("one blank", "unreadable_file"),
    ]
    partition_dir = status_df.where("branch = 'Köln'").first().folder
    assert (
        partition_dir == "Stops_Worksheet.csv/branch=K~C3~B6ln"
        and len(read_csv_parts(output_dir / partition_dir)) == 1
    )
