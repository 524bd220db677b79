"""Gap filling for daily time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routebook.run import Period


def fill_missing_days(
    df: DataFrame, group_col: str, date_col: str, period: Period
) -> DataFrame:
    """Add a row for each date of the period that is missing from a group, with nulls in the value columns.

    ``df`` must have at most one row per group and date, all within the period. Each row is exploded into
    the dates up to the next row, so the input is scanned once and no join to a date spine is needed.
    """
    window = Window.partitionBy(group_col).orderBy(date_col)
    start = F.when(
        F.lag(date_col).over(window).isNull(), F.lit(period.first)
    ).otherwise(F.col(date_col))
    end = F.coalesce(F.date_sub(F.lead(date_col).over(window), 1), F.lit(period.last))
    exploded = df.withColumn("_dates", F.sequence(start, end)).withColumn(
        "_date", F.explode("_dates")
    )
    value_cols = [name for name in df.columns if name not in (group_col, date_col)]
    return exploded.select(
        group_col,
        F.col("_date").alias(date_col),
        *(
            F.when(F.col("_date") == F.col(date_col), F.col(name)).alias(name)
            for name in value_cols
        ),
    )
