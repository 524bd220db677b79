"""Word splitting and 64-bit fingerprints of word n-grams. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from routebook.llm.arrays import RaggedArray, mix64, ragged_ranges
from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

# Any odd number works as the rolling hash base; this one is the fractional part of the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class Words:
    """Word boundaries for a batch of texts, with words indexed consecutively across the batch.

    Word ``i`` spans bytes ``starts[i]:stops[i]`` of ``text.values``, and text ``t`` contains words
    ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.text = RaggedArray.of_bytes(texts)
        data = self.text.values
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.text.offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text.offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_byte_ranges(self.text.values, self.starts, self.stops - self.starts)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash each byte range, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    hashes = mix64(
        uint64_view[starts] & _BYTE_MASKS.take(sizes, mode="clip")
    ) + sizes.view(np.uint64)

    long_ranges = np.flatnonzero(sizes > 8)
    chunk_indices = ragged_ranges(1, (sizes[long_ranges] - 1) // 8)
    range_indices = long_ranges[chunk_indices.owners]
    byte_offsets = 8 * chunk_indices.values
    chunks = uint64_view[starts[range_indices] + byte_offsets] & _BYTE_MASKS.take(
        sizes[range_indices] - byte_offsets, mode="clip"
    )
    np.add.at(
        hashes, range_indices, mix64(mix64(chunks) + byte_offsets.view(np.uint64))
    )
    return hashes


class RollingHash:
    """A rolling hash over words that fingerprints a span of any length in constant time."""

    def __init__(self, words: Words) -> None:
        hashes = words.hashes()
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._rewind = np.full(
            len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the fingerprint of each word span ``starts[i]:stops[i]``. Spans must be non-empty."""
        return mix64((self._sums[stops] - self._sums[starts]) * self._rewind[starts])
