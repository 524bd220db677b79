"""Comparing results regardless of the order of their rows."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from routebook.schemas import SCHEMAS
from routebook.sql import load_statement


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables of a data folder."""
    with duckdb.connect() as database:
        for name in SCHEMAS:
            database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return database.sql(sql).to_arrow_table()


def run_sql_statement(data_dir: str, name: str) -> pa.Table:
    """What the SQL statement of that name returns."""
    return query(data_dir, load_statement(name))


def to_pandas_df(result: DataFrame | pa.Table) -> pd.DataFrame:
    """A result as a pandas frame."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pandas()


def to_sorted_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """A result's rows in a fixed order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result),
        key=lambda row: [(value is not None, _round_if_float(value)) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple], expected: pa.Table | Iterable[tuple]
) -> None:
    """Rows must be equal; doubles may differ in their last digits only."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Column names, types and rows must all be equal."""
    table = actual.toArrow()
    got, wanted = (
        [(field.name, field.type) for field in side.schema]
        for side in (table, expected)
    )
    assert got == wanted, f"{got} != {wanted}"
    assert_same_rows(table, expected)


def _round_if_float(value):
    return round(value, 6) if isinstance(value, float) else value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
