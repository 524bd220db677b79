"""NumPy views of Arrow columns for vectorized processing inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routebook.shipping import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, prefix_sums(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """Return a zero-copy byte view of a string or binary column, which must not contain nulls."""
        large_binary = column.cast(pa.large_binary())
        _, offset_buffer, data = large_binary.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """Build a ragged array from a list column. Null lists become empty rows."""
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls.of_lengths(column.flatten().to_numpy(zero_copy_only=False), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values with a boolean mask, preserving the number of rows."""
        return RaggedArray(
            self.values[mask],
            self.offsets - np.searchsorted(np.flatnonzero(~mask), self.offsets),
        )

    def lists(self, dtype: type | None = None) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        values = self.values.astype(dtype or self.values.dtype, copy=False)
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array of their raw bytes."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets.buffers()[1], data]
        )

    def strings(self) -> pa.Array:
        """Convert rows of UTF-8 bytes to an Arrow string array."""
        return self.binary().view(pa.string())


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``values`` with a leading 0."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def ragged_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> RaggedArray:
    """Return one row of consecutive integers for each start and length."""
    offsets = prefix_sums(lengths)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about ``size`` bytes or elements of ``column``.

    A task's working memory then depends on ``size`` and the longest row, rather than on Spark's batch size.
    """
    for batch in filter(len, batches):
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        starts = prefix_sums(length_fn(batch[column]).fill_null(0).to_numpy())[:-1]
        for start_row, num_rows in zip(*find_runs(starts // size)):
            yield batch.slice(start_row, num_rows)
