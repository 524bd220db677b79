"""Pack examples into training sequences under multiple limits, using vector bin packing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.llm.arrays import RaggedArray, slice_batches, prefix_sums
from routebook.llm.frames import id_column, text_column
from routebook.llm.tokens import TextEncoder
from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

_POOL_BYTES = 2**22
_POOL_IDS = 2**21
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long, "
    "ids binary, loss_mask binary"
)

# A batch of examples packed together: document ids, token ids and the per-token loss mask.
Pool = tuple[pa.Array, RaggedArray, np.ndarray]


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence limits on ``tokens``, ``segments`` (pieces of examples) and ``loss_tokens``.

    An example is split only if it exceeds a limit by itself. If ``max_gap`` is set, an example is also split
    to fill a sequence that would otherwise have more than that many unused tokens.
    """

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    max_gap: int | None = None

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def pack_texts(
    docs: DataFrame,
    encoder: TextEncoder,
    limits: SequenceLimits = SequenceLimits(),
    *,
    prompt: str | None = None,
) -> DataFrame:
    """Encode each row's ``text`` and pack it as ``pack_examples`` does, in the same task.

    Tokens from the column named by ``prompt`` are prepended and masked out of the loss. Null text is treated
    as empty, so every row has at least an end-of-sequence token.
    """
    prompts = text_column(prompt) if prompt else F.lit("")
    examples = docs.select(id_column(), text_column(), prompts.alias("prompt"))
    return _pack(examples, partial(_encode_text_pools, encoder=encoder), limits)


def pack_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Pack examples with ``doc_id``, ``ids`` and a boolean ``loss_mask`` into sequences within ``limits``.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within its example of ``doc_tokens`` tokens,
    ``loss_tokens``, ``sequence_id`` and ``offset`` in that sequence, ``ids`` as little-endian unsigned 32-bit
    integers and ``loss_mask`` as one byte per token. Each token belongs to exactly one piece. Sequence ids are
    unique but not consecutive.

    Every row is a separate example, even with a null or duplicate ``doc_id``, and other columns are ignored.
    Rows without tokens produce no pieces, null token ids become 0, and a token contributes to the loss unless
    its mask is false. Long examples are split into as many pieces as needed and never truncated. Empty input
    produces no rows.

    Each task packs its rows in pools of roughly a thousand sequences, so no shuffle is needed. Of the pieces
    that fit the current sequence, it picks the one whose demand has the largest weighted dot product with the
    remaining capacity, breaking ties by smallest id (Panigrahy et al. 2011, "Heuristics for Vector Bin Packing").
    """
    ids = F.transform(
        F.coalesce(F.col("ids").cast("array<long>"), F.array()),
        lambda token_id: F.coalesce(token_id, F.lit(0)),
    )
    mask = F.transform(
        "ids", lambda _, index: F.coalesce(F.get("loss_mask", index), F.lit(True))
    )
    return _pack(
        examples.select(id_column(), ids.alias("ids"), mask.alias("loss_mask")),
        _read_tokenized_pools,
        limits,
    )


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), *, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``segment_lengths`` and concatenated ``ids`` and ``loss_mask``.

    Sequences are padded to the token limit unless their length is a power of two. Padding is masked out of the loss.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids", "loss_mask"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("used")
    )
    padded_length = (
        F.when(F.bit_count("used") == 1, F.col("used"))
        .otherwise(limits.tokens)
        .cast("int")
    )
    padded_columns = [
        F.rpad(
            F.reduce(f"pieces.{name}", F.lit(b""), lambda acc, x: F.concat(acc, x)),
            padded_length * len(pad),
            F.lit(pad),
        )
        for name, pad in (("ids", pad_id.to_bytes(4, "little")), ("loss_mask", b"\0"))
    ]
    return sequences.select("sequence_id", "pieces.length", *padded_columns).toDF(
        "sequence_id", "segment_lengths", "ids", "loss_mask"
    )


def _pack(
    examples: DataFrame, pools: Callable[..., Iterator[Pool]], limits: SequenceLimits
) -> DataFrame:
    """Pack each partition, sorting it first so task retries are deterministic regardless of input order."""
    ordered = examples.sortWithinPartitions(*examples.columns).withColumn(
        "part", F.spark_partition_id()
    )
    return ordered.mapInArrow(
        partial(_pack_partition, pools=pools, limits=limits), _PIECES_SCHEMA
    )


def _encode_text_pools(batch: pa.RecordBatch, encoder: TextEncoder) -> Iterator[Pool]:
    for pool in slice_batches(
        slice_batches([batch], "text", _POOL_BYTES), "prompt", _POOL_BYTES
    ):
        ids = encoder.encode_with_end(pool["text"])
        loss_mask = np.ones(len(ids.values), bool)
        if RaggedArray.of_bytes(pool["prompt"]).values.size:
            prompts = encoder.encode(pool["prompt"])
            insert_positions = np.repeat(ids.offsets[:-1], prompts.lengths)
            ids = RaggedArray(
                np.insert(ids.values, insert_positions, prompts.values),
                ids.offsets + prompts.offsets,
            )
            loss_mask = np.insert(loss_mask, insert_positions, False)
        yield pool["doc_id"], ids, loss_mask


def _read_tokenized_pools(batch: pa.RecordBatch) -> Iterator[Pool]:
    for pool in slice_batches([batch], "ids", _POOL_IDS):
        yield pool["doc_id"], RaggedArray.of_lists(pool["ids"]), RaggedArray.of_lists(
            pool["loss_mask"]
        ).values


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    pools: Callable[..., Iterator[Pool]],
    limits: SequenceLimits,
) -> Iterator[pa.RecordBatch]:
    num_sequences = 0
    for batch in batches:
        for doc_ids, ids, loss_mask in pools(batch):
            loss_prefix_sums = prefix_sums(loss_mask)
            placements = sorted(_place(ids.offsets, loss_prefix_sums, limits))
            start, sequence_index, offset = (
                np.array(placements, np.int64).reshape(-1, 3).T
            )
            bounds = np.append(start, len(ids.values))
            example_index = np.searchsorted(ids.offsets, start, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(example_index),
                    "start": start - ids.offsets[example_index],
                    "length": np.diff(bounds),
                    "loss_tokens": np.diff(loss_prefix_sums[bounds]),
                    "doc_tokens": ids.lengths[example_index],
                    "sequence_id": (batch["part"][0].as_py() << 32)
                    + num_sequences
                    + sequence_index,
                    "offset": offset,
                    "ids": RaggedArray(ids.values.astype("<u4"), bounds).binary(),
                    "loss_mask": RaggedArray(loss_mask.view(np.uint8), bounds).binary(),
                }
            )
            num_sequences += sequence_index.max(initial=-1) + 1


def _place(
    bounds: np.ndarray, loss_prefix_sums: np.ndarray, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Fill sequences greedily, yielding each piece's start in the pool, sequence index and offset in the sequence."""
    start, stop = _split_oversized_examples(bounds, loss_prefix_sums, limits)
    capacity = np.array([limits.tokens, limits.loss_tokens, limits.segments], float)
    demand = np.stack(
        [
            stop - start,
            loss_prefix_sums[stop] - loss_prefix_sums[start],
            np.ones(len(start)),
        ]
    )
    # Normalise each dimension by the sequence capacity and weight it by the pool's total demand.
    weights = demand.sum(axis=1) / capacity**3
    is_pending = np.ones(len(start), bool)

    for sequence_index in count():
        if not is_pending.any():
            return
        remaining = capacity.copy()
        while remaining[0] and remaining[2]:
            scores = (weights * remaining) @ demand * is_pending
            feasible_scores = scores * (
                (demand[0] <= remaining[0]) & (demand[1] <= remaining[1])
            )
            piece = feasible_scores.argmax()
            end = stop[piece]
            if not feasible_scores[piece]:
                if limits.max_gap is None or remaining[0] <= limits.max_gap:
                    break
                piece = scores.argmax()
                end = _find_max_piece_end(
                    start[piece],
                    stop[piece],
                    loss_prefix_sums,
                    int(remaining[0]),
                    int(remaining[1]),
                )
                if end == start[piece]:
                    break
            yield start[piece], sequence_index, limits.tokens - int(remaining[0])
            consumed = (
                end - start[piece],
                loss_prefix_sums[end] - loss_prefix_sums[start[piece]],
            )
            remaining -= (*consumed, 1)
            demand[:2, piece] -= consumed
            start[piece], is_pending[piece] = end, end < stop[piece]


def _split_oversized_examples(
    bounds: np.ndarray, loss_prefix_sums: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Split examples that exceed a limit, and return the start and stop offsets of all pieces."""
    start = bounds[:-1]
    stop = bounds[1:]
    split_points = [bounds]
    while len(start):
        start = _find_max_piece_end(
            start, stop, loss_prefix_sums, limits.tokens, limits.loss_tokens
        )
        start, stop = start[start < stop], stop[start < stop]
        split_points.append(start)
    piece_bounds = np.unique(np.concatenate(split_points))
    return piece_bounds[:-1].copy(), piece_bounds[1:]


def _find_max_piece_end(
    start: np.ndarray,
    stop: np.ndarray,
    loss_prefix_sums: np.ndarray,
    max_tokens: int,
    max_loss_tokens: int,
) -> np.ndarray:
    """Return the largest end offset, up to ``stop``, that keeps a piece from ``start`` within both token limits."""
    loss_limit_end = (
        np.searchsorted(
            loss_prefix_sums, loss_prefix_sums[start] + max_loss_tokens, "right"
        )
        - 1
    )
    return np.minimum(np.minimum(stop, start + max_tokens), loss_limit_end)
