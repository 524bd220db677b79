"""Joins and message passing between blocks of graph nodes.

As in blocked matrix factorization, each row holds all the data sent from one block to another, as NumPy arrays.
A vector is therefore shuffled once per destination block instead of once per edge, and each task runs only a few
dense array operations.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

# ``news`` counts the row's new edges, so convergence can be checked without deserializing the payload.
BLOCK_SCHEMA = "block long, sender long, news long, data binary"

Arrays = dict[str, np.ndarray]
BlockMessages = Iterable[tuple[int, Arrays]]
JoinStep = Callable[[Arrays, list[Arrays]], BlockMessages]


def serialize_messages(sender: int, messages: BlockMessages) -> pa.Table:
    """Serialize the messages from ``sender`` into one row per destination block."""
    block_ids, new_edge_counts, payloads = [], [], []
    for block_id, arrays in messages:
        block_ids.append(block_id)
        new_edge_counts.append(np.count_nonzero(arrays.get("fresh", ())))
        payloads.append(_serialize_arrays(arrays))
    int_columns = [
        pa.array(column, pa.int64())
        for column in (block_ids, [sender] * len(block_ids), new_edge_counts)
    ]
    return pa.table(
        [*int_columns, pa.array(payloads, pa.binary())],
        ["block", "sender", "news", "data"],
    )


def deserialize_messages(messages: pa.Table | pa.RecordBatch) -> list[Arrays]:
    """Deserialize message payloads, sorted by sender so that the result is independent of shuffle order."""
    payloads = messages["data"]
    return [
        _deserialize_arrays(payloads[i].as_buffer())
        for i in np.argsort(messages["sender"]).tolist()
    ]


def map_blocks(
    blocks_df: DataFrame, step_fn: Callable[[Arrays], BlockMessages]
) -> DataFrame:
    """Apply ``step_fn`` to each block and return the messages it emits."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            yield from serialize_messages(
                row["block"][0].as_py(), step_fn(*deserialize_messages(row))
            ).to_batches()

    return blocks_df.mapInArrow(process_partition, BLOCK_SCHEMA)


def join_blocks(
    blocks_df: DataFrame, messages_df: DataFrame, step_fn: JoinStep
) -> DataFrame:
    """Cogroup each block with its incoming messages, apply ``step_fn`` and return the messages it emits."""

    def process_cogroup(
        key: tuple[pa.Scalar], block: pa.Table, messages: pa.Table
    ) -> pa.Table:
        return serialize_messages(
            key[0].as_py(),
            step_fn(*deserialize_messages(block), deserialize_messages(messages)),
        )

    return (
        blocks_df.groupBy("block")
        .cogroup(messages_df.groupBy("block"))
        .applyInArrow(process_cogroup, BLOCK_SCHEMA)
    )


def gather_blocks(
    messages_df: DataFrame, step_fn: Callable[[list[Arrays]], BlockMessages]
) -> DataFrame:
    """Apply ``step_fn`` to each block's incoming messages, for steps that do not need the block's own data."""

    def process_group(key: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
        return serialize_messages(
            key[0].as_py(), step_fn(deserialize_messages(messages))
        )

    return messages_df.groupBy("block").applyInArrow(process_group, BLOCK_SCHEMA)


def _serialize_arrays(arrays: Arrays) -> bytes:
    """Serialize arrays to bytes, downcasting int64 arrays to the smallest unsigned dtype that fits."""
    parts = []
    for name, arr in arrays.items():
        wire_dtype = (
            np.min_scalar_type(arr.view(np.uint64).max(initial=0))
            if arr.dtype == np.int64
            else arr.dtype
        )
        parts.append(
            (
                name,
                arr.dtype.str,
                arr.shape,
                wire_dtype.str,
                arr.astype(wire_dtype, copy=False).tobytes(),
            )
        )
    return pickle.dumps(parts)


def _deserialize_arrays(payload: pa.Buffer) -> Arrays:
    return {
        name: np.frombuffer(data, wire_dtype).astype(dtype, copy=False).reshape(shape)
        for name, dtype, shape, wire_dtype, data in pickle.loads(payload)
    }
