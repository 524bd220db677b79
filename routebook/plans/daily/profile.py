"""Profile the five input tables before the run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.columns import column
from routebook.functions.quantities import nan_to_null
from routebook.functions.sketches import estimate_distinct_count, distinct_sketch
from routebook.functions.text import known_text
from routebook.operators.keyed import union_tables
from routebook.schemas import EXPORT_SCHEMAS
from routebook.sources.tables import Tables


def approx_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, missing and approximate distinct counts for each input column, to help detect bad exports.

    Nulls, NaNs and missing-value markers count as missing. Each table is scanned once, and only
    fixed-size sketches are shuffled.
    """
    return union_tables(
        *map(
            _profile_table,
            EXPORT_SCHEMAS,
            Tables(spark, data_dir).open(*EXPORT_SCHEMAS),
        )
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    normalized = df.select(
        *(_normalize_value(name, dtype).alias(name) for name, dtype in df.dtypes)
    )
    column_stats = []
    for name in normalized.columns:
        value = column(name)
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(value)).alias("missing"),
                F.least(
                    estimate_distinct_count(distinct_sketch(value)), F.count(value)
                ).alias("distinct_values"),
            )
        )
    summary = normalized.agg(F.array(*column_stats).alias("columns"))
    return summary.select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def _normalize_value(name: str, dtype: str) -> Column:
    if dtype == "string":
        return known_text(name)
    # Adding 0.0 normalizes -0.0 to 0.0.
    return (
        nan_to_null(column(name)) + 0.0
        if dtype in ("float", "double")
        else column(name)
    )
