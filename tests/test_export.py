"""Tests for exporting the worksheet as CSV, from tables and from a single business's raw files."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import PySparkException

from routebook import InputError
from routebook.plans.daily.from_files import worksheet_from_files
from routebook.plans.daily.worksheet import worksheet_export
from routebook.run import DEFAULT_RUN
from routebook.sources.exports import read_csv_export
from routebook.sources.layouts import INVOICES
from tests.support.compare import to_sorted_tuples
from tests.support.files import (
    SURVEY_REASON_HEADER,
    read_csv_parts,
    make_valid_branch,
    workbook,
    write_files,
)
from tests.support.tables import at, add_seq, write_tables

VERDICT_HEADERS = [
    "Expected Day of Sale",
    "Invoice on Expected Day",
    "Sale Made on Expected Day?",
    "Net Sales for Expected Day",
    "Positive Sale",
    "Last Sale Date",
    "Last Sale Date Amount",
    "Sale Complete On Expected Day?",
    "Survey Results",
]
STOP_HEADERS = ["Customer ID", "Territory", "Phase", "Day Of Week"]
HEADERS = [
    *STOP_HEADERS,
    "stop_no",
    "customer_name",
    "channel",
    "notes",
    "Region",
    "district",
    *VERDICT_HEADERS,
]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_single_file_export_preserves_row_order_and_special_characters(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "🚚",
        "a",
        "\ufeff",
        "\x00",
        "\u2028",
    ]
    notes = [
        "N/A",
        "null",
        "NaN",
        *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(3000)),
    ]
    stops = add_seq(
        [(-n, "T1", 1, 2, None, "", None, text) for n, text in enumerate(notes)]
    )
    data_dir = write_tables(tmp_path / "in", stops=rng.sample(stops, len(stops)))

    exported_df = worksheet_export(
        spark, data_dir, output_dir=str(tmp_path), single_file=True
    )
    [[header, *records]] = read_csv_parts(tmp_path / "Stops_Worksheet.csv")
    assert header == HEADERS
    assert [record[header.index("notes")] for record in records] == notes
    assert to_sorted_tuples(
        exported_df.select(-exported_df.customer_id, "customer_name", "notes")
    ) == [(n, None, text) for n, text in enumerate(notes)]


def test_export_overwrites_previous_output_unless_inputs_are_invalid(
    spark, dirty_dir, tmp_path
):
    output_dir = str(tmp_path)
    worksheet_dir = tmp_path / "Stops_Worksheet.csv"
    worksheet_export(spark, dirty_dir, output_dir=output_dir)
    before = read_csv_parts(worksheet_dir)

    with pytest.raises(InputError):
        worksheet_export(
            spark,
            write_tables(tmp_path / "no_calendar", route_calendar=[]),
            output_dir=output_dir,
        )
    assert read_csv_parts(worksheet_dir) == before

    assert worksheet_export(
        spark, write_tables(tmp_path / "nobody_due"), output_dir=output_dir
    ).isEmpty()
    assert read_csv_parts(worksheet_dir) == [[HEADERS]]
    assert (tmp_path / "no_calendar").exists()


def export_from_files(spark, tmp_path, overrides: dict, **settings) -> list[list[str]]:
    data_dir = write_files(tmp_path / "in", make_valid_branch() | overrides)
    worksheet_from_files(
        spark,
        data_dir,
        run=DEFAULT_RUN,
        output_dir=str(tmp_path),
        single_file=True,
        **settings,
    )
    [records] = read_csv_parts(tmp_path / "Stops_Worksheet.csv")
    return records


def test_worksheet_from_files_preserves_extra_columns(spark, tmp_path):
    overrides = {
        "Stops_Report.csv": (
            "\ufeffTel. No,Customer ID,Territory,Phase,Day Of Week\r\n"
            '"1\n2",A3,R1,1,2\r\nNA,A1,R2,1,2\r\n9\r\n'
        ),
        "Invoices_Report.csv": "\ufeffDate,Customer ID,Total Cases\n1/29/2024,A1,5\n\n1/29/2024,A1,0.125\n,A3\n",
        "No_Sale_Survey.csv": f"Customer Num,Date Completed,{SURVEY_REASON_HEADER}\nA3,2024-01-29,N/A\n",
        "config/region lookup.xlsx": workbook(
            [["Depot No.", "Territory", "Region"], [7, "R1", "North"]]
        ),
    }
    missed_values = [
        "",
        "No",
        "",
        "0",
        "No Sale Last 6 Days",
        "",
        "6 Day Non Buy",
        "Missed Stop",
    ]
    served_values = [
        "2024-01-29",
        "Yes",
        "5.12",
        "1",
        "2024-01-29 00:00:00",
        "0.125",
        "Completed",
        "Completed",
    ]
    assert export_from_files(spark, tmp_path, overrides, text_ids=True) == [
        ["Tel. No", *STOP_HEADERS, "Depot No.", "Region", *VERDICT_HEADERS],
        ["1\n2", "A3", "R1", "1", "2", "7", "North", "2024-01-29", *missed_values],
        ["", "A1", "R2", "1", "2", "", "", "2024-01-29", *served_values],
    ]


def test_malformed_file_fails_job_and_preserves_previous_worksheet(spark, tmp_path):
    before = export_from_files(spark, tmp_path, {})
    header = "Customer ID,Date,Total Cases\n"
    # Synthetic files that are deliberately malformed.
    for overrides, error_type, message in [
        (
            {"Invoices_Report.csv": "Customer ID,Date\n"},
            InputError,
            "Invoices_Report.csv.*Total Cases",
        ),
        ({"Invoices_Report.csv": ""}, InputError, "Invoices_Report.csv.*Customer ID"),
        (
            {"Invoices_Report.csv": f"{header}1,29.01.2024,5\n"},
            PySparkException,
            "unreadable Date: 29.01.2024",
        ),
        (
            {"Invoices_Report.csv": f"{header}1,2024-01-29,1,000\n"},
            PySparkException,
            "too many fields",
        ),
        (
            {"Invoices_Report.csv": f"{header}1,2020-01-29,,5\n"},
            PySparkException,
            "too many fields",
        ),
        (
            {"Invoices_Report.csv": f"{header}1,1/29/2024 14:30 PM,5\n"},
            PySparkException,
            "unreadable Date",
        ),
        ({"config/phases.xlsx": b"PK"}, InputError, "phases.xlsx cannot be opened"),
        (
            {"config/region lookup.xlsx": workbook([["Region"]])},
            InputError,
            "lookup.xlsx.*Territory",
        ),
    ]:
        with pytest.raises(error_type, match=message):
            export_from_files(spark, tmp_path, overrides)
        assert read_csv_parts(tmp_path / "Stops_Worksheet.csv") == [before]


def test_large_csv_is_read_in_multiple_partitions_and_preserves_order(
    spark, tmp_path, configure
):
    text = "Customer ID,Date,Total Cases\n" + "".join(
        f'{n},"2024-01-29",1\n' for n in range(5000)
    )
    configure({"spark.sql.files.maxPartitionBytes": "10000"})
    df = read_csv_export(
        spark, f"{write_files(tmp_path, {'big.csv': text})}/big.csv", INVOICES
    )
    assert df.rdd.getNumPartitions() > 5
    assert df.orderBy("seq").toArrow()["customer_id"].to_pylist() == list(range(5000))


def test_csv_with_multiline_fields_is_splittable(spark, tmp_path, configure):
    rng = random.Random(0)
    tokens = ['"', ",", "\n", "\n", "\r\n", "é", "word "]
    notes = ["".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(1500)]
    notes[700] = "a field that covers several whole splits\n" * 400
    escaped_notes = [note.replace('"', '""') for note in notes]
    text = "".join(
        f'{n},,1,12" pipe,"{note}"\r\n' for n, note in enumerate(escaped_notes)
    )
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    data_dir = write_files(
        tmp_path,
        {"big.csv": f'Customer ID,Date,Total Cases,Item,"Long\nnote"\r\n{text}'},
    )
    df = read_csv_export(spark, f"{data_dir}/big.csv", INVOICES)
    assert df.select("seq.split").distinct().count() > 5
    assert [(row[1], *row[-2:]) for row in df.orderBy("seq").collect()] == [
        (n, '12" pipe', note) for n, note in enumerate(notes)
    ]


def test_parses_common_date_and_number_formats(spark, tmp_path):
    expected_by_line = {
        "1,2024-01-29 14:30,.5": (1, at("2024-01-29 14:30"), 0.5),
        "2.0,2024-01-29T14:30:00.5,1e-7": (2, at("2024-01-29 14:30:00.5"), 1e-7),
        " +3 ,1/29/2024 2:30:00 PM,-3.": (3, at("2024-01-29 14:30"), -3.0),
        "4,2024/1/9 12:05 am,inf": (4, at("2024-01-09 00:05"), math.inf),
        "9007199254740993.0,9/3/2023 12:30PM,2E3": (
            9007199254740993,
            at("2023-09-03 12:30"),
            2000.0,
        ),
    }
    header = "Customer ID,Date,Total Cases\n"
    data_dir = write_files(
        tmp_path,
        {
            "usual.csv": header + "\n".join(expected_by_line),
            "dotted.csv": f"{header}1,03.09.2023,1",
        },
    )
    assert to_sorted_tuples(
        read_csv_export(spark, f"{data_dir}/usual.csv", INVOICES).drop("seq")
    ) == list(expected_by_line.values())
    custom_format_df = read_csv_export(
        spark, f"{data_dir}/dotted.csv", INVOICES, "dd.MM.yyyy"
    )
    assert to_sorted_tuples(custom_format_df.select("invoice_ts")) == [
        (at("2023-09-03"),)
    ]
