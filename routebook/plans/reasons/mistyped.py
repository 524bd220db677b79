"""Fuzzy-match surveys submitted with a mistyped customer ID."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.functions.dates import day_of
from routebook.operators.keyed import lookup, union_tables
from routebook.operators.schedule import with_customer
from routebook.plans.visits.log import open_visits
from routebook.run import DEFAULT_RUN, Run
from routebook.sources.tables import Tables
from routebook.workspace import materialize

_ROUTE_KEYS = ["territory", "survey_day"]
# Number of digits in the largest signed 64-bit integer.
_MAX_DIGITS = 19


def mistyped_survey_customers(
    spark: SparkSession, data_dir: str, *, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Match surveys with an unknown customer ID to the intended customer.

    ``candidates`` counts the open visits on the sender's route that day. A candidate matches if its ID is one
    edit from the typed ID: a digit insertion, deletion or substitution, or a transposition of adjacent digits.
    ``status`` is ``matched`` (with ``meant_id`` set) for exactly one match, otherwise ``ambiguous`` or ``unmatched``.

    The few hundred single-edit variants of each ID serve as join keys, so a survey is never joined to a whole route.
    They are on the streamed side of the hash join, so no task has to hold them in memory.
    """
    tables = Tables(spark, data_dir)
    known_ids = (
        table.select("customer_id", F.lit(True).alias("known"))
        for table in (tables.stops, tables.invoices)
    )
    all_ids = union_tables(tables.surveys.select("customer_id"), *known_ids).where(
        F.col("customer_id").isNotNull()
    )
    unknown_ids = (
        all_ids.groupBy("customer_id")
        .agg(F.count("known").alias("known"))
        .where("known = 0")
        .drop("known")
    )
    senders = tables.read("survey_senders").withColumnRenamed("survey_seq", "seq")
    orphan_surveys = materialize(
        with_customer(tables.surveys, unknown_ids, "inner")
        .join(senders, "seq", "left")
        .select(
            "seq",
            F.col("customer_id").alias("typed_id"),
            day_of("survey_ts").alias("survey_day"),
            "territory",
        )
    )

    visits = open_visits(tables, run).where(F.col("territory").isNotNull())
    visits = visits.select(
        "territory", F.col("visit_day").alias("survey_day"), "customer_id"
    )
    visits = materialize(
        lookup(
            visits,
            orphan_surveys.select(*_ROUTE_KEYS).distinct().hint("shuffle_hash"),
            _ROUTE_KEYS,
            "left_semi",
        )
    )
    # The ID variants compress so well that, without the hint, Spark would underestimate their size and broadcast them.
    matches = (
        orphan_surveys.where(F.col("typed_id") >= 0)
        .select(*_ROUTE_KEYS, "typed_id")
        .distinct()
        .withColumn(
            "customer_id",
            F.explode(_single_edit_candidates(F.col("typed_id").cast("string"))),
        )
        .join(visits.hint("shuffle_hash"), [*_ROUTE_KEYS, "customer_id"])
        .groupBy(*_ROUTE_KEYS, "typed_id")
        .agg(F.count("*").alias("fits"), F.min("customer_id").alias("meant_id"))
    )
    status = (
        F.when(F.col("fits") == 1, "matched")
        .when(F.col("fits") > 1, "ambiguous")
        .otherwise("unmatched")
    )
    return lookup(
        lookup(orphan_surveys, visits.groupBy(*_ROUTE_KEYS).count(), _ROUTE_KEYS),
        matches,
        [*_ROUTE_KEYS, "typed_id"],
    ).select(
        *orphan_surveys.columns,
        F.zeroifnull("count").alias("candidates"),
        status.alias("status"),
        F.when(F.col("fits") == 1, F.col("meant_id")).alias("meant_id"),
    )


def _single_edit_candidates(typed_id: Column) -> Column:
    """Return the distinct IDs within one edit of the digit string ``typed_id``."""
    padded_id = F.lpad(typed_id, _MAX_DIGITS, "0")

    def splice_digits(
        digits: Column, pos: Column, delete_count: int, replacement: Column
    ) -> Column:
        return F.concat(
            F.left(digits, pos), replacement, F.substr(digits, pos + delete_count + 1)
        ).try_cast("bigint")

    def generate_edits_at(pos: Column) -> Column:
        return F.array(
            splice_digits(typed_id, pos, 1, F.lit("")),
            splice_digits(
                padded_id, pos, 2, F.reverse(F.substr(padded_id, pos + 1, F.lit(2)))
            ),
            *(splice_digits(typed_id, pos, 0, F.lit(digit)) for digit in string.digits),
            *(
                splice_digits(padded_id, pos, 1, F.lit(digit))
                for digit in string.digits
            ),
        )

    return F.array_distinct(
        F.flatten(F.transform(F.lit(list(range(_MAX_DIGITS))), generate_edits_at))
    )
