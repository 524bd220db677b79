"""Tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from routebook.catalog import JOBS
from routebook.cli import main
from tests.support.compare import assert_same_rows, run_sql_statement
from tests.support.files import read_csv_parts, make_valid_branch, write_files

pytestmark = pytest.mark.usefixtures("spark")

RUN_TIME_ARGS = ["--run-time", "2024-01-30 08:00"]


def test_save_option_writes_report_as_parquet(dirty_dir, tmp_path):
    assert (
        main(
            [
                "outcome_rollup",
                dirty_dir,
                *RUN_TIME_ARGS,
                "--save",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert_same_rows(
        pq.read_table(tmp_path / "result"),
        run_sql_statement(dirty_dir, "outcome_rollup"),
    )


def test_settings_are_passed_to_job(tmp_path, capsys):
    data_dir = write_files(tmp_path / "in", make_valid_branch())
    options = ["--output", str(tmp_path), "--set", "single_file=true"]
    assert main(["worksheet_from_files", data_dir, *RUN_TIME_ARGS, *options]) == 0
    [records] = read_csv_parts(tmp_path / "Stops_Worksheet.csv")
    assert [record[0] for record in records] == ["Customer ID", "3", "1", "2"]
    assert "Missed Stop" in capsys.readouterr().out


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(dirty_dir, capsys):
    assert main(["stop_worksheet", dirty_dir, "--run-time", "2023-10-05 08:00"]) == 1
    assert "no row for 2023-10-04" in capsys.readouterr().err
    assert main(["stop_worksheet", f"{dirty_dir}/nowhere"]) == 1
    assert "nowhere/stops.parquet" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["worksheet_export", "data"], "needs --output"),
        (["stop_worksheet", "data", "--output", "out"], "takes no --output"),
        (["stop_worksheet", "data", "--set", "colour=1"], "no setting 'colour'"),
        (["follow_up_list", "data", "--set", "calls_per_region"], "expected NAME=JSON"),
        (["stop_worksheet", "data", "--lookback-days", "0"], "at least one day"),
    ],
)
def test_invalid_arguments_exit_with_usage_error(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
