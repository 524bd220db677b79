"""Deduplicate passages across documents using a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routebook.llm.arrays import RaggedArray, ragged_ranges, find_runs, slice_batches
from routebook.llm.frames import (
    compute_arrow_columns,
    id_column,
    stored,
    text_column,
    with_group_summary,
)
from routebook.llm.words import RollingHash, Words
from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

_SLICE_BYTES = 2**19
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
# The key includes a text hash to distinguish different texts with the same id.
_TEXT_KEY = ["doc_id", "version"]


def remove_repeated_passages(
    docs: DataFrame, *, min_words: int = 50, head_words: int = 20
) -> DataFrame:
    """Remove every run of ``min_words`` or more words that also occurs in a document with a smaller id.

    ``docs`` must have ``doc_id`` and ``text``. All rows and columns are preserved, with ``text`` deduplicated
    and two columns added or replaced: ``removed_words``, and ``removed_spans``, the half-open ranges of removed
    word indices. Words are matched exactly, ignoring whitespace, and removed with their trailing whitespace.
    The first document containing a passage keeps it. Repeats within one id are also kept, so duplicate rows get
    the same result. Null, empty and short texts, and rows with a null id, are returned unchanged. Long texts
    are never truncated, and empty input produces no rows.

    Every window of ``min_words`` words selects the suffix at its minimiser, or head: the run of ``head_words``
    words with the smallest hash. Identical windows select identical heads, so sampling about one suffix in
    sixteen finds every duplicate. A suffix's context is the span covered by all windows that selected it.
    Suffixes are sorted by head and context, and adjacent ones are compared. Matching contexts are duplicates
    and need no further check. If only the heads match, every window of ``min_words`` words around the head is
    compared, for one document per context. The result is exact except for 64-bit hash collisions. The sort
    uses range partitioning, so a frequent passage is spread over many tasks.
    """
    if not 0 < head_words <= min_words:
        raise ValueError("head_words must lie between 1 and min_words")
    texts = docs.select(
        id_column(), F.hash("text").alias("version"), text_column()
    ).where(F.col("doc_id").isNotNull())
    sample_suffixes = partial(
        _sample_suffixes, min_words=min_words, head_words=head_words
    )
    suffixes = _extract_items_per_text(
        texts, sample_suffixes, "head: long, context: long, start: int, stop: int"
    )
    sort_keys = ["head", "context", "doc_id"]
    suffix_array = suffixes.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    matches = stored(
        suffix_array.mapInArrow(
            _compare_adjacent_suffixes,
            "doc_id long, version int, start int, stop int, whole boolean",
        )
    )

    candidate_docs, candidate_spans = _with_spans(
        docs, matches.where(~F.col("whole")), "inner"
    )
    candidate_docs = candidate_docs.select(
        id_column(),
        F.hash("text").alias("version"),
        text_column(),
        candidate_spans.alias("spans"),
    )
    windows = _extract_items_per_text(
        candidate_docs,
        partial(_fingerprint_extensions, min_words=min_words),
        "window: long, start: int",
    )
    doc_id_bounds = {"first": F.min("doc_id"), "last": F.max("doc_id")}
    shared_windows = with_group_summary(
        windows, "window", "doc_id", F.col("first") < F.col("last"), **doc_id_bounds
    )
    extended_matches = shared_windows.where(
        F.col("doc_id") > F.col("first")
    ).withColumn("stop", F.col("start") + min_words)

    duplicates = matches.where("whole").unionByName(
        extended_matches, allowMissingColumns=True
    )
    docs_with_spans, spans = _with_spans(docs, duplicates, "left")
    affected_text = F.when(spans.isNotNull(), text_column()).otherwise("").alias("text")
    cleaned = compute_arrow_columns(
        _remove_spans,
        [affected_text, spans.alias("spans")],
        f"text string, spans {_SPANS_TYPE}",
        _SLICE_BYTES,
    )
    removed_words = F.aggregate(
        cleaned["spans"],
        F.lit(0).cast("long"),
        lambda total, span: total + span.stop - span.start,
    )
    text = F.when(spans.isNotNull(), cleaned["text"]).otherwise(F.col("text"))
    return docs_with_spans.withColumns(
        {
            "text": text,
            "removed_words": removed_words,
            "removed_spans": cleaned["spans"],
        }
    ).drop(spans)


def _extract_items_per_text(
    texts: DataFrame, extract: partial, item_schema: str
) -> DataFrame:
    """Apply ``extract`` to the texts, materialise one array per text and explode it to one row per item."""
    extracted = stored(
        texts.mapInArrow(
            extract, f"doc_id long, version int, items array<struct<{item_schema}>>"
        )
    )
    return extracted.select(*_TEXT_KEY, F.inline("items"))


def _with_spans(
    docs: DataFrame, spans: DataFrame, how: str
) -> tuple[DataFrame, Column]:
    """Join each document to its span array, which is bounded by its text length. Return the result and that column."""
    spans_by_text = spans.groupBy(*_TEXT_KEY).agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    join_condition = (docs["doc_id"] == spans_by_text["doc_id"]) & (
        F.hash(docs["text"]) == spans_by_text["version"]
    )
    joined = docs.join(spans_by_text.hint("shuffle_hash"), join_condition, how)
    return (
        joined.drop(spans_by_text["doc_id"], spans_by_text["version"]),
        spans_by_text["spans"],
    )


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int, head_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        words = Words(batch["text"])
        window_starts = ragged_ranges(
            words.offsets[:-1], np.maximum(words.counts - min_words + 1, 0)
        ).values
        rolling_hash = RollingHash(words)
        positions = np.arange(len(words.starts) - head_words + 1)
        head_hashes = rolling_hash.of(positions, positions + head_words)
        minimisers = find_minimisers(head_hashes, min_words - head_words + 1)[
            window_starts
        ]
        run_starts, run_lengths = find_runs(minimisers)
        start = window_starts[run_starts]
        stop = window_starts[run_starts] + run_lengths - 1 + min_words
        hashes = {
            "head": head_hashes[minimisers[run_starts]],
            "context": rolling_hash.of(start, stop),
        }
        yield batch.select(_TEXT_KEY).append_column(
            "items", _group_items_by_text(words, hashes, start=start, stop=stop)
        )


def find_minimisers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of each sliding window's minimum hash by its upper 32 bits, taking the leftmost on ties."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _compare_adjacent_suffixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield sorted suffixes whose context duplicates an earlier document's (``whole``), and possible partial matches.

    Suffixes cannot be compared across batch boundaries, so each batch's first and last heads count as partial matches.
    """
    for batch in filter(len, batches):
        head, context, doc_id = (
            batch[name].to_numpy() for name in ("head", "context", "doc_id")
        )
        run_starts, run_lengths = find_runs(context)
        is_full_match = doc_id > np.repeat(doc_id[run_starts], run_lengths)

        run_starts, run_lengths = find_runs(head)
        is_partial_match = context[run_starts] != context[run_starts + run_lengths - 1]
        is_partial_match &= np.minimum.reduceat(
            doc_id, run_starts
        ) < np.maximum.reduceat(doc_id, run_starts)
        is_partial_match[[0, -1]] = True
        spans = batch.select([*_TEXT_KEY, "start", "stop"]).append_column(
            "whole", pa.array(is_full_match)
        )
        yield spans.filter(is_full_match | np.repeat(is_partial_match, run_lengths))


def _fingerprint_extensions(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Fingerprint every window of ``min_words`` words within each head's context."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        words = Words(batch["text"])
        start, stop = _to_word_spans(words, batch["spans"])
        window_starts = ragged_ranges(start, stop - start - min_words + 1).values
        hashes = {
            "window": RollingHash(words).of(window_starts, window_starts + min_words)
        }
        yield batch.select(_TEXT_KEY).append_column(
            "items", _group_items_by_text(words, hashes, start=window_starts)
        )


def _remove_spans(batch: pa.RecordBatch) -> list[pa.Array]:
    """Merge overlapping or adjacent spans and remove their words. Return the cleaned texts and merged spans."""
    words = Words(batch["text"])
    start, stop = _to_word_spans(words, batch["spans"])
    running_max_stop = np.maximum.accumulate(stop)
    is_new_span = np.ones(len(start), bool)
    is_new_span[1:] = (start[1:] > running_max_stop[:-1]) | (
        np.diff(np.searchsorted(words.offsets, start, "right")) > 0
    )
    start = start[is_new_span]
    stop = running_max_stop[np.roll(is_new_span, -1)]

    text_end = words.text.offsets[np.searchsorted(words.offsets, start, "right")]
    byte_stops = np.minimum(
        np.append(words.starts, len(words.text.values))[stop], text_end
    )
    keep_mask = np.ones(len(words.text.values), bool)
    for byte_start, byte_stop in zip(words.starts[start], byte_stops):
        keep_mask[byte_start:byte_stop] = False
    return [
        words.text.where(keep_mask).strings(),
        _group_items_by_text(words, {}, start=start, stop=stop),
    ]


def _to_word_spans(words: Words, span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text spans to batch-wide start and stop indices into ``words``, sorted by start."""
    base_offsets = np.repeat(
        words.offsets[:-1], span_lists.value_lengths().fill_null(0)
    )
    start, stop = (
        base_offsets + field.to_numpy() for field in span_lists.flatten().flatten()
    )
    order = np.argsort(start)
    return start[order], stop[order]


def _group_items_by_text(
    words: Words, hashes: dict[str, np.ndarray], **positions: np.ndarray
) -> pa.Array:
    """Group items sorted by ``start`` into one list of structs per text, making ``positions`` relative to that text."""
    offsets = np.searchsorted(positions["start"], words.offsets)
    base_offsets = words.offsets[RaggedArray(positions["start"], offsets).owners]
    fields = {name: values.view(np.int64) for name, values in hashes.items()}
    fields |= {
        name: (values - base_offsets).astype(np.int32)
        for name, values in positions.items()
    }
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.record_batch(fields).to_struct_array()
    )
