"""Elias-Fano coding of non-decreasing integers, with random access."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

# Header fields: value count, size of the high-bit vector in bytes, and number of low bits per value.
_HEADER = "<IIB"
_SAMPLE_STEP = 256


@dataclass(frozen=True)
class EliasFano:
    """Stores ``count`` non-decreasing integers up to ``u`` in about ``2 + log2(u / count)`` bits each.

    ``lows`` holds the lowest ``low_bits`` bits of each value. The high bits of value ``i``, plus ``i``, give the
    position of the ``i``-th set bit in the bit vector ``highs``. ``samples`` holds the position of every 256th set
    bit, so a lookup scans only the bits between two samples. Bits are packed least significant first.
    """

    count: int
    low_bits: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of unsigned 64-bit integers."""
        values, count = np.asarray(values).astype("<u8"), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the numbers must not decrease")
        low_bits = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        lows = np.unpackbits(
            values.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
        )[:, :low_bits]
        positions = (values >> low_bits).astype(np.int64) + np.arange(count)
        highs = np.zeros(positions.max(initial=-1) + 1, bool)
        highs[positions] = True
        packed = (
            np.packbits(bits, axis=None, bitorder="little") for bits in (lows, highs)
        )
        return cls(count, low_bits, positions[::_SAMPLE_STEP].astype("<u4"), *packed)

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialise the output of ``to_bytes``, leaving the stream positioned just after it."""
        count, high_bytes, low_bits = struct.unpack(
            _HEADER, stream.read(struct.calcsize(_HEADER))
        )
        samples = np.frombuffer(stream.read(4 * -(-count // _SAMPLE_STEP)), "<u4")
        lows = np.frombuffer(stream.read(-(-count * low_bits // 8)), np.uint8)
        return cls(
            count,
            low_bits,
            samples,
            lows,
            np.frombuffer(stream.read(high_bytes), np.uint8, high_bytes),
        )

    def to_bytes(self) -> bytes:
        """Serialise as a nine-byte header followed by the samples, the low bits and the high bits."""
        header = struct.pack(_HEADER, self.count, len(self.highs), self.low_bits)
        return b"".join(
            [header, self.samples.tobytes(), self.lows.tobytes(), self.highs.tobytes()]
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``start`` to ``stop - 1`` without decoding the rest."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start}:{stop} is not within {self.count} numbers")
        if start == stop:
            return np.zeros(0, np.uint64)
        start_sample = start // _SAMPLE_STEP
        stop_sample = -(-stop // _SAMPLE_STEP)
        begin = int(self.samples[start_sample])
        end = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        positions = (
            begin
            + np.flatnonzero(_unpack_bits(self.highs, begin, end))[
                start % _SAMPLE_STEP :
            ][: stop - start]
        )
        high = (positions - np.arange(start, stop)).astype(np.uint64)
        low = _unpack_bits(
            self.lows, start * self.low_bits, stop * self.low_bits
        ).reshape(stop - start, self.low_bits)
        return high << self.low_bits | low @ (
            1 << np.arange(self.low_bits, dtype=np.uint64)
        )


def _unpack_bits(packed: np.ndarray, begin: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[begin // 8 : -(-end // 8)], bitorder="little")[
        begin % 8 :
    ][: end - begin]
