"""Skew-tolerant joins between raw fact rows and dimension tables with one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, NumericType, TimestampNTZType

from routebook.functions.columns import column
from routebook.operators.keyed import lookup
from routebook.session import get_shuffle_partitions
from routebook.workspace import materialize

_MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_VALUE = 16
_SAMPLE_FRACTION = 0.01
_HOT_KEY_ROWS = 100_000
_MAX_SALTED_KEYS = 100


class Dimension:
    """A derived dimension table with one row per non-null ``key``, materialized and sized once.

    Spark's size estimates for derived tables are unreliable, so this class chooses the join strategy.
    Small tables are broadcast. Large ones use a shuffle hash join with salted hot keys. The dimension
    is the smaller side and is not skewed, so it serves as the build side and the fact rows need no sort.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        self._table = materialize(df)
        self._key = key
        self._is_small = _fits_broadcast(self._table)

    def add_to(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the dimension to ``df``, which must have a unique ``seq`` column."""
        if self._is_small:
            return df.join(F.broadcast(self._table), self._key, how)
        hot_keys = find_hot_keys(df, self._key)
        return salted_lookup(
            df, self._table.hint("shuffle_hash"), self._key, hot_keys, ["seq"], how
        )


class KeyFilter:
    """A semi-join filter that restricts a large table to a batch's ``key`` values before a shuffle."""

    def __init__(self, batch: DataFrame, key: str) -> None:
        self._batch, self._key = batch, key

    def narrow(self, df: DataFrame) -> DataFrame:
        """Keep rows whose key is in the batch, or all rows if the key set is too large to broadcast."""
        return (
            df
            if self._keys is None
            else lookup(df, F.broadcast(self._keys), [self._key], "left_semi")
        )

    @cached_property
    def _keys(self) -> DataFrame | None:
        keys = materialize(self._batch.select(self._key).distinct())
        return keys if _fits_broadcast(keys) else None


def filter_to_batch_bounds(df: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep rows that could match ``batch``, based on the min/max of its integer, date and timestamp columns.

    Unlike ``KeyFilter``, this works for a batch of any size.
    """
    fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, IntegralType | DateType | TimestampNTZType)
    ]
    if not fields:
        return df
    cols = [column(field.name) for field in fields]
    # Collect the bounds as strings because Python cannot represent dates beyond the year 9999.
    bounds = (
        F.struct(
            F.min(col).cast("string"), F.max(col).cast("string"), F.max(col.isNull())
        )
        for col in cols
    )
    for field, col, (lower, upper, has_null) in zip(
        fields, cols, batch.agg(*bounds).first()
    ):
        in_bounds = col.between(
            F.lit(lower).cast(field.dataType), F.lit(upper).cast(field.dataType)
        )
        df = df.where(in_bounds | col.isNull() if has_null else in_bounds)
    return df


def find_hot_keys(df: DataFrame, key: str, min_rows: int = _HOT_KEY_ROWS) -> list:
    """Return the most frequent ``key`` values with at least ``min_rows`` rows, estimated from a 1% sample."""
    sample_counts = df.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    hot_key_counts = sample_counts.where(F.col("count") >= min_rows * _SAMPLE_FRACTION)
    return [
        row[key]
        for row in hot_key_counts.orderBy(F.desc("count")).take(_MAX_SALTED_KEYS)
    ]


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Sequence,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run ``lookup``, salting ``hot_keys`` to distribute their rows across all shuffle partitions.

    The salt is a hash of the ``spread_by`` columns, and each hot key's lookup row is replicated for
    every salt value. ``hot_keys`` only affects performance: the result is the same for any list.
    """
    if not hot_keys:
        return lookup(df, lookup_df, [key], how)
    is_hot_key = F.col(key).isin(*hot_keys) | (
        F.col(key).isNull() & F.lit(None in hot_keys)
    )
    # Salts are hash-partitioned, so several per partition are needed to balance the load.
    num_salts = F.when(
        is_hot_key, 8 * get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
    salted_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup(salted_df, salted_lookup_df, [key, "_salt"], how).drop("_salt")


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the estimated size of ``df`` is within the limit."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    byte_lengths = [
        F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
        for name in non_numeric_cols
    ]
    estimated_bytes = df.agg(
        F.sum(sum(byte_lengths, F.lit(_BYTES_PER_VALUE * len(df.columns))))
    ).first()[0]
    return (estimated_bytes or 0) <= _MAX_BROADCAST_BYTES
