"""SentencePiece normalisation that tracks the source offset of every byte."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from routebook.llm.arrays import RaggedArray, ragged_ranges, prefix_sums
from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

# The character that represents a space in SentencePiece vocabularies.
SPACE_MARK = "▁"

_SPACE = ord(" ")


@dataclass(frozen=True)
class AlignedTexts:
    """Texts being normalised, with the source offset of each byte and of each text's end.

    All bytes of a character or replacement map to the start offset of the original sequence.
    """

    text: RaggedArray
    source: np.ndarray
    source_ends: np.ndarray

    @classmethod
    def of(cls, text: RaggedArray) -> AlignedTexts:
        """Create the initial alignment for unmodified UTF-8 texts."""
        source = np.arange(len(text.values), dtype=np.int32)
        continuation_indices = np.flatnonzero(text.values & 0xC0 == 0x80)
        for _ in range(3):
            source[continuation_indices] = source[continuation_indices - 1]
        return cls(text, source, text.offsets[1:])

    def where(self, mask: np.ndarray) -> AlignedTexts:
        """Keep only the bytes selected by ``mask``."""
        return AlignedTexts(self.text.where(mask), self.source[mask], self.source_ends)

    def replace(
        self, starts: np.ndarray, lengths: np.ndarray, replacements: RaggedArray
    ) -> AlignedTexts:
        """Replace sorted, disjoint, non-empty byte ranges with the rows of ``replacements``."""
        if not len(starts):
            return self
        repeats = np.ones(len(self.source), np.int64)
        repeats[ragged_ranges(starts, lengths).values] = 0
        repeats[starts] = replacements.lengths
        new_offsets = prefix_sums(repeats)
        data = np.repeat(self.text.values, repeats)
        data[ragged_ranges(new_offsets[starts], replacements.lengths).values] = (
            replacements.values
        )
        return AlignedTexts(
            RaggedArray(data, new_offsets[self.text.offsets]),
            np.repeat(self.source, repeats),
            self.source_ends,
        )


class CharacterMap:
    """A precompiled character map, stored as the trie size, a double-array trie and null-terminated replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_size // 4, 4).astype(np.int64)
        # Each unit packs either a label, a leaf flag and a child offset, or a leaf value.
        self._label = units & 0x800000FF
        self._value = units & 0x7FFFFFFF
        self._has_leaf = units & 0x100 != 0
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_size)
        self._replacement_ends = np.flatnonzero(self._replacements == 0)

    def edits(
        self, texts: RaggedArray, protected: Sequence[bytes] = ()
    ) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
        """Return the start offsets, lengths and replacements of the leftmost-longest matches.

        Symbols in ``protected`` are skipped as a unit and left unchanged.
        """
        lengths, values = self._longest_prefixes(texts)
        for symbol in sorted(protected, key=len):
            for row, offset in zip(texts, texts.offsets):
                positions = [
                    offset + match.start()
                    for match in re.finditer(b"(?=%s)" % re.escape(symbol), row)
                ]
                lengths[positions], values[positions] = len(symbol), -1
        starts = _drop_overlapping_matches(np.flatnonzero(lengths), lengths)
        starts = starts[values[starts] >= 0]
        offset = values[starts]
        ranges = ragged_ranges(
            offset,
            self._replacement_ends[np.searchsorted(self._replacement_ends, offset)]
            - offset,
        )
        return (
            starts,
            lengths[starts],
            RaggedArray(self._replacements[ranges.values], ranges.offsets),
        )

    def _longest_prefixes(self, text: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and value of the longest key at each byte, using a vectorised trie traversal."""
        lengths, values = np.zeros((2, len(text.values)), np.int64)
        is_end = np.zeros(len(text.values) + 1, bool)
        is_end[text.offsets] = True
        start = np.flatnonzero(text.values & 0xC0 != 0x80)
        node, depth = np.zeros(len(start), np.int64), 0
        while len(start):
            byte = text.values[start + depth]
            node = self._children[node] ^ byte
            matches = self._label[node] == byte
            start = start[matches]
            node = node[matches]
            depth = depth + 1
            is_key = self._has_leaf[node]
            lengths[start[is_key]], values[start[is_key]] = (
                depth,
                self._value[self._children[node[is_key]]],
            )
            has_next = ~is_end[start + depth]
            start, node = start[has_next], node[has_next]
        return lengths, values


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's optional character map, followed by its whitespace rules."""

    character_map: CharacterMap | None
    add_dummy_prefix: bool
    remove_extra_spaces: bool
    protected: Sequence[bytes] = ()

    def apply(self, texts: RaggedArray) -> AlignedTexts:
        """Normalise UTF-8 texts. Spaces are not escaped, and any ``SPACE_MARK`` is converted to a space."""
        aligned, source_starts, deleted = (
            AlignedTexts.of(texts),
            texts.offsets[:-1],
            texts.offsets[-1:],
        )
        if self.character_map:
            starts, lengths, replacements = self.character_map.edits(
                texts, self.protected
            )
            aligned = aligned.replace(starts, lengths, replacements)
            deleted = np.append(starts[replacements.lengths == 0], deleted)
        if self.remove_extra_spaces:
            # Each text now starts at its first non-space character, even if the map deletes that character.
            aligned = _collapse_spaces(aligned)
            first_retained = np.append(aligned.source, 0)[aligned.text.offsets[:-1]]
            source_starts = np.minimum(
                first_retained, deleted[np.searchsorted(deleted, source_starts)]
            )
        if self.add_dummy_prefix:
            aligned = _add_dummy_prefix(aligned, texts.lengths > 0, source_starts)
        mark_offsets = np.array(
            [
                match.start()
                for match in re.finditer(SPACE_MARK.encode(), aligned.text.values)
            ],
            int,
        )
        spaces = RaggedArray(
            np.full(len(mark_offsets), _SPACE, np.uint8),
            np.arange(len(mark_offsets) + 1),
        )
        aligned = aligned.replace(
            mark_offsets, np.full(len(mark_offsets), len(SPACE_MARK.encode())), spaces
        )
        return _strip_trailing_spaces(aligned) if self.remove_extra_spaces else aligned


def _drop_overlapping_matches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Select non-overlapping matches from left to right. Only those that overlap the next need checking."""
    stops = starts + lengths[starts]
    keep_mask = np.ones(len(starts), bool)
    for i in np.flatnonzero(stops[:-1] > starts[1:]):
        if keep_mask[i]:
            keep_mask[i + 1 : np.searchsorted(starts, stops[i])] = False
    return starts[keep_mask]


def _collapse_spaces(texts: AlignedTexts) -> AlignedTexts:
    """Strip leading spaces and collapse consecutive spaces into one."""
    is_space = texts.text.values == _SPACE
    after_space = np.append(True, is_space)
    after_space[texts.text.offsets] = True
    return texts.where(~(is_space & after_space[:-1]))


def _add_dummy_prefix(
    texts: AlignedTexts, mask: np.ndarray, source_starts: np.ndarray
) -> AlignedTexts:
    positions = texts.text.offsets[:-1][mask]
    prefixed = RaggedArray.of_lengths(
        np.insert(texts.text.values, positions, _SPACE), texts.text.lengths + mask
    )
    return AlignedTexts(
        prefixed,
        np.insert(texts.source, positions, source_starts[mask]),
        texts.source_ends,
    )


def _strip_trailing_spaces(texts: AlignedTexts) -> AlignedTexts:
    """Strip trailing spaces and move each text's source end offset to the first stripped space."""
    starts = texts.text.offsets[:-1]
    stops = texts.text.offsets[1:]
    non_space_indices = np.append(-1, np.flatnonzero(texts.text.values != _SPACE))
    new_stops = np.maximum(
        non_space_indices[np.searchsorted(non_space_indices, stops) - 1] + 1, starts
    )
    keep_mask = np.ones(len(texts.source), bool)
    keep_mask[ragged_ranges(new_stops, stops - new_stops).values] = False
    source_ends = np.where(
        new_stops < stops, np.append(texts.source, 0)[new_stops], texts.source_ends
    )
    return AlignedTexts(texts.text, texts.source, source_ends).where(keep_mask)
