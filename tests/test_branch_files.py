"""Tests for loading branch CSV exports and workbooks."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path

import pytest

from routebook.plans.branches.loading import (
    csv_quarantine,
    load_calendar_workbooks,
    load_invoice_files,
    load_stop_files,
    load_survey_files,
    load_territory_workbooks,
)
from routebook.sinks.set_aside import open_quarantine
from routebook.sources.layouts import (
    CALENDAR,
    CSV_LAYOUTS,
    INVOICES,
    STOPS,
    SURVEYS,
    TERRITORIES,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.files import (
    SURVEY_REASON_HEADER,
    RawCell,
    read_exports,
    read_sheet,
    workbook,
)
from tests.support.tables import at, read_rows, write_tables

LOADERS = {
    STOPS: load_stop_files,
    INVOICES: load_invoice_files,
    SURVEYS: load_survey_files,
}

# Synthetic field values, both valid and deliberately malformed.
INTEGER_STRINGS = [
    "7",
    "007",
    "-3",
    "2147483648",
    "-9223372036854775808",
    "9223372036854775808",
    "0" * 30 + "1",
]
RAW_VALUES_BY_TYPE = {
    "int": [*INTEGER_STRINGS, "1", "2", "3", "4", " 1", "1.0", "+1", "٣", "1\n"],
    "bigint": [*INTEGER_STRINGS * 3, "1 ", "1e3", "NEW", "-"],
    "double": ["1.5", "-0", "0.004", "12", "-007.250"] * 3
    + ["1.", ".5", "1e3", "1,000", "1d", "Infinity", "9" * 400],
    "timestamp_ntz": [
        *[
            "2024-01-29",
            "1/5/2024",
            "01/05/2024 14:30:59",
            "2023-09-03 00:30:00",
            "2/29/2024",
            "1500-01-01",
        ]
        * 4,
        *[
            "2023-02-29",
            "13/1/2024",
            "2024-1-5",
            "2024-01-29T10:00:00",
            "2024-01-29 24:00:00",
            "1/5/24",
        ],
        *["2024-01-29 10:00", "0000-01-01", "2024-01-29 23:59:60", "today"],
    ],
    "string": [
        *["T1", " spaced ", 'say "hi"', '"', '""', "a,b"],
        *["two\nlines", "cr\r\n\r\nlf", "back\\", "é休🚚", "$1", "none"],
    ],
}


def make_random_exports() -> list[tuple[str, str]]:
    rng, files = random.Random(0), []
    for index in range(90):
        layout = CSV_LAYOUTS[index % 3]
        columns = [
            (f.header, f.type)
            for f in layout.fields
            if rng.random() < (0.97 if f.required else 0.5)
        ]
        columns = rng.sample([*columns, ("Other, too", "string")], len(columns) + 1)
        newline = rng.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=newline,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        buffer.write(rng.choice(["", "\ufeff"]) + rng.choice(["", "", newline]))
        writer.writerow(header for header, _ in columns)
        for _ in range(rng.randint(0, 40)):
            record = [
                rng.choice(RAW_VALUES_BY_TYPE[data_type] + ["", "N/A", "-nan"])
                for _, data_type in columns
            ]
            writer.writerow(
                rng.choices(
                    [record, record[:1], record[:-1], [*record, ""], []],
                    [16, 1, 1, 1, 1],
                )[0]
            )
        files.append(
            (
                f"b{index}/{layout.file_name}",
                buffer.getvalue().removesuffix(rng.choice(["", newline])),
            )
        )

    header = f"Customer Num,Date Completed,{SURVEY_REASON_HEADER}\n"
    long_reason = 'x""\n,' * 50_000
    return [
        *files,
        ("empty/Stops_Report.csv", ""),
        ("blank/Invoices_Report.csv", "\ufeff\r\n\n"),
        ("long/No_Sale_Survey.csv", f'{header}1,2024-01-29,"{long_reason}"\n2,,'),
        (
            "stray/No_Sale_Survey.csv",
            f'{header}1,,5" pipe\n2,,"quoted" tail\n \n3,,"never closed\n4,,x\n',
        ),
        ("twice/No_Sale_Survey.csv", header + header),
        ("b0/Copy of No_Sale_Survey.csv", f"{header}1,,x\n"),
        ("b0/old/No_Sale_Survey.csv", f"{header}x,,x\n"),
        ("No_Sale_Survey.csv", f"{header}x,,x\n"),
    ]


@pytest.fixture(scope="module", params=["random", "sample"])
def files_dir(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_tables(
        tmp_path_factory.mktemp("files"), csv_files=make_random_exports()
    )


@pytest.mark.parametrize("layout", LOADERS, ids=lambda layout: layout.table)
def test_loaded_records_match_reference_parser(spark, files_dir, layout):
    expected, _ = read_exports(read_rows(files_dir, "csv_files"), layout)
    assert len(expected) > 100
    assert_same_rows(LOADERS[layout](spark, files_dir), expected)


def test_quarantine_matches_reference_parser_and_is_idempotent(
    spark, files_dir, tmp_path
):
    files = read_rows(files_dir, "csv_files")
    expected = [
        error for layout in CSV_LAYOUTS for error in read_exports(files, layout)[1]
    ]
    for _ in range(2):
        assert_same_rows(
            csv_quarantine(spark, files_dir, output_dir=str(tmp_path)), expected
        )


def test_bare_carriage_return_is_preserved_in_field(spark, tmp_path):
    files = [
        (
            "a/Stops_Report.csv",
            "Customer ID,Territory,Phase,Day Of Week\r\n1,T\r1,1,2\r\n",
        )
    ]
    assert to_sorted_tuples(
        load_stop_files(spark, write_tables(tmp_path, csv_files=files))
    ) == [("a", 1, 1, "T\r1", 1, 2, None)]


def test_reloading_file_overwrites_only_its_rows_and_quarantine_records(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")

    def load_batch(batch_name: str, **csv_by_branch: str) -> list[tuple]:
        header = "Customer ID,Date,Total Cases\n"
        files = [
            (f"{branch}/Invoices_Report.csv", text and header + text)
            for branch, text in csv_by_branch.items()
        ]
        df = load_invoice_files(
            spark,
            write_tables(tmp_path / batch_name, csv_files=files),
            output_dir=output_dir,
        )
        return to_sorted_tuples(df.select("branch", "customer_id"))

    initial_rows = load_batch(
        "first",
        a="1,2024-01-01,1\n2,,1\nx,,1\n",
        b="3,2024-01-01,1\n4,2024-01-02,1\ny,,\n",
        c="5,1/3/2024,1",
    )
    assert initial_rows == [("a", 1), ("a", 2), ("b", 3), ("b", 4), ("c", 5)]
    assert (
        len(
            {
                partition.name
                for partition in Path(output_dir).glob(
                    "branch_invoices/*/invoice_day=*"
                )
            }
        )
        == 4
    )

    assert load_batch("second", a="6,2024-01-02,1\n", c="") == [
        ("a", 6),
        ("b", 3),
        ("b", 4),
    ]
    assert to_sorted_tuples(
        open_quarantine(spark, output_dir).read().select("file_path", "problem")
    ) == [
        ("b/Invoices_Report.csv", "bad_value"),
        ("c/Invoices_Report.csv", "empty_file"),
    ]


@pytest.mark.parametrize(
    ("layout", "load"),
    [(CALENDAR, load_calendar_workbooks), (TERRITORIES, load_territory_workbooks)],
)
def test_sample_workbooks_match_reference_parser(spark, sample_dir, layout, load):
    expected = []
    for path, content in read_rows(sample_dir, "workbook_files"):
        branch, _, file_name = path.partition("/")
        for row_no, row in (
            read_sheet(content).items() if file_name == layout.file_name else ()
        ):
            if all(field.header in row for field in layout.fields if field.required):
                row["Date"] = (
                    None if isinstance(row.get("Date"), str) else row.get("Date")
                )
                expected.append(
                    (
                        branch,
                        row_no,
                        *(row.get(field.header) for field in layout.fields),
                    )
                )
    assert len(expected) > 100
    assert_same_rows(
        load(spark, sample_dir).select("branch", "row_no", *layout.names), expected
    )


def test_calendar_loader_handles_string_and_date_storage_formats(spark, tmp_path):
    sheet = [
        ["Phase", "Remark", "Date", ("Day ", "Of Week")],
        ["One", None, at("2024-01-29"), "Monday"],
        [],
        [None, None, at("2024-01-30 06:00:00.4"), "Tuesday "],
        ["four", None, "2024-01-31", "NA"],
        [None, "only a remark"],
        ["", None, RawCell('s="1">')],
        [
            "Four",
            None,
            RawCell('t="d"><v>2024-01-31T23:59:59.700</v>'),
            ("Sat", "urday"),
        ],
        [
            RawCell('t="e"><v>#N/A</v>'),
            None,
            1e12,
            RawCell('t="str"><f>A1</f><v>Sunday</v>'),
        ],
    ]
    expected = [
        (2, at("2024-01-29"), "Monday", "One", 2, 1),
        (4, at("2024-01-30 06:00"), "Tuesday ", None, None, None),
        (5, None, None, "four", None, None),
        (6, None, None, None, None, None),
        (8, at("2024-02-01"), "Saturday", "Four", 7, 4),
        (9, None, "Sunday", None, 1, None),
    ]
    workbooks = {
        "a/config/phases.xlsx": workbook(sheet),
        "b/config/phases.xlsx": workbook(sheet, shared=False, from_1904=True),
        "a/config/~$phases.xlsx": workbook(sheet),
        "cut/config/phases.xlsx": workbook(sheet)[:400],
        "index/config/phases.xlsx": workbook([*sheet, [RawCell('t="s"><v>999</v>')]]),
        "low/config/phases.xlsx": workbook([[], *sheet]),
        "typo/config/phases.xlsx": workbook(
            [["Date", "Day of Week", "Phase"], [1, "Monday", "One"]]
        ),
    }
    data_dir = write_tables(tmp_path / "in", workbook_files=list(workbooks.items()))
    output_dir = str(tmp_path / "out")
    assert to_sorted_tuples(
        load_calendar_workbooks(spark, data_dir, output_dir=output_dir)
    ) == [(b, *r) for b in "ab" for r in expected]
    assert to_sorted_tuples(
        open_quarantine(spark, output_dir)
        .read()
        .select("file_path", "problem", "column_name")
    ) == [
        ("cut/config/phases.xlsx", "unreadable_file", None),
        ("index/config/phases.xlsx", "unreadable_file", None),
        ("low/config/phases.xlsx", "missing_column", "Date"),
        ("typo/config/phases.xlsx", "missing_column", "Day Of Week"),
    ]


def test_flags_first_row_per_territory(spark, tmp_path):
    sheet = [
        ["Region", "Territory"],
        ["NA", "R1"],
        [("A & ", "B "), "R1"],
        ["x_x000D_"],
        ["y", "null"],
        [None, "r1"],
    ]
    workbooks = [
        (f"{branch}/config/region lookup.xlsx", workbook(sheet, shared=branch == "a"))
        for branch in "ab"
    ]
    expected = [
        (2, "R1", None, None, True),
        (3, "R1", "A & B ", None, False),
        (4, None, "x\r", None, True),
        (5, None, "y", None, False),
        (6, "r1", None, None, True),
    ]
    loaded_df = load_territory_workbooks(
        spark, write_tables(tmp_path, workbook_files=workbooks)
    )
    assert to_sorted_tuples(loaded_df) == [
        (branch, *row) for branch in "ab" for row in expected
    ]


def test_corrupt_workbooks_do_not_fail_load(spark, tmp_path):
    rng = random.Random(0)
    valid_bytes = workbook([["Territory"], ["R1"]])
    workbooks = []
    for index in range(2000):
        # One byte is deliberately corrupted.
        corrupt_bytes = bytearray(valid_bytes)
        corrupt_bytes[rng.randrange(len(valid_bytes))] = rng.randrange(256)
        workbooks.append((f"b{index}/config/region lookup.xlsx", bytes(corrupt_bytes)))
    output_dir = str(tmp_path / "out")
    loaded_df = load_territory_workbooks(
        spark,
        write_tables(tmp_path / "in", workbook_files=workbooks),
        output_dir=output_dir,
    )
    assert loaded_df.where("territory = 'R1'").count() + open_quarantine(
        spark, output_dir
    ).read().count() == len(workbooks)
