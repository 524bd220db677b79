"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routebook.folders import Folder
from routebook.functions.columns import alias_columns
from routebook.llm.arrays import slice_batches
from routebook.session import configured
from routebook.shipping import register_module_by_value
from routebook.workspace import materialize

register_module_by_value(__name__)

_MAX_BROADCAST_BYTES = 32 * 2**20
_NUM_SALTS = 16


def text_column(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def id_column(name: str = "doc_id") -> Column:
    """Cast an id column to 64-bit integers."""
    return F.col(name).cast("long").alias(name)


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files.

    The checkpoint's size estimate is dropped. Joins multiply estimates, so in a loop they would grow to
    millions of digits. Without an estimate, Spark also broadcasts the data only after measuring its actual size.
    """
    return _checkpoint(df)[0]


class LoopCheckpointer:
    """Checkpoints each iteration of a loop, retaining only the latest checkpoint in the shared directory."""

    def __init__(self) -> None:
        self._written: Folder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` like ``stored``. It may depend on the previous checkpoint, which is then deleted."""
        checkpointed_df, checkpoint_dir = _checkpoint(df)
        self.clear()
        self._written = checkpoint_dir
        return checkpointed_df

    def clear(self) -> None:
        """Delete the last checkpoint written by this instance."""
        if self._written is not None:
            self._written.remove()
            self._written = None


def _checkpoint(df: DataFrame) -> tuple[DataFrame, Folder]:
    """Checkpoint ``df`` and return the result with its newly created checkpoint directory."""
    spark = df.sparkSession
    with configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        # Spark reads this setting when a DataFrame is created, so a new one is needed here.
        jdf = materialize(df.select("*"))._jdf
    no_stats_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(no_stats_jdf, spark), Folder(
        spark, jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )


def with_join_hint(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Hint a broadcast join if broadcasting is enabled and ``df`` is at most 32 MB, else a shuffle hash join."""
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if (
        broadcast_enabled
        and (df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= _MAX_BROADCAST_BYTES
    ):
        return F.broadcast(df)
    return df.hint("shuffle_hash")


def with_group_summary(
    df: DataFrame, key: str, spread_by: str, having: Column, **aggregates: Column
) -> DataFrame:
    """Add per-group ``aggregates`` to each row, keeping only the groups that satisfy ``having``.

    Unlike a window function, this never collects a whole group in one task. Aggregates are combined
    map-side, replicated for each salt present in the group, and joined back on ``key`` and a salt derived
    from ``spread_by``. Adaptive query execution splits any partition that is still skewed.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(_NUM_SALTS)))
    summary_df = salted_df.groupBy(key).agg(
        F.expr("bit_or(shiftleft(1, _salt))").alias("_salts"),
        *alias_columns(aggregates),
    )
    salts = F.filter(
        F.lit(list(range(_NUM_SALTS))), lambda salt: F.bit_get("_salts", salt) == 1
    )
    replicated_df = summary_df.where(having).select(
        key, F.explode(salts).alias("_salt"), *aggregates
    )
    return salted_df.join(replicated_df.hint("shuffle_hash"), [key, "_salt"]).drop(
        "_salt"
    )


def compute_arrow_columns(
    func: Callable[[pa.RecordBatch], Sequence],
    input_cols: Sequence[Column],
    schema: str,
    slice_size: int,
) -> dict[str, Column]:
    """Apply ``func`` to slices of ``input_cols`` in an Arrow UDF and return the columns defined by ``schema``.

    Slices are sized by the first input column. Only the input columns are sent to Python, and only once.
    """
    result_type = StructType.fromDDL(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in map(pa.RecordBatch.from_struct_array, batches):
            for batch_slice in slice_batches(
                [batch], batch.schema.names[0], slice_size
            ):
                yield pa.StructArray.from_arrays(func(batch_slice), result_type.names)

    result = F.arrow_udf(process_batches, result_type)(F.struct(*input_cols))
    return {name: result[name] for name in result_type.names}
