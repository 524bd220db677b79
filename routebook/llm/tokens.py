"""Executor-side tokenization, with a per-worker cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from routebook.llm.arrays import RaggedArray
from routebook.llm.words import hash_byte_ranges
from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

PUNCTUATION = b".,;:!?"

_CACHE_BYTES = 64 * 2**20
_CACHE_SLOTS = 2**22
_WORDS_PER_CALL = 2**14
_IDS = pa.list_(pa.int32())
# Lookup table marking the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IN_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
# Pre-tokenizer regex for word-level BPE vocabularies: contractions, letters, single digits and other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


class WordCache:
    """Encodes texts word by word, caching up to 64 MB of words and their token ids.

    ``cuts[a, b]`` is true if a text can be split between bytes ``a`` and ``b`` without changing its token ids.
    When the cache is full it evicts the newest half, since frequent words tend to appear early. Words are
    looked up by hash and appended in place, so encoding does not slow down as the cache grows.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], list[list[int]]], cuts: np.ndarray
    ) -> None:
        self._encode_words = encode_words
        self._cuts = cuts.T.ravel()
        self._words = _RaggedBuffer(np.uint8)
        self._ids = _RaggedBuffer(np.int32)
        self._entries = np.full(_CACHE_SLOTS, -1, np.int32)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids for each row of UTF-8 bytes."""
        boundaries = self._word_bounds(texts)
        words = RaggedArray(texts.values, boundaries).strings().dictionary_encode()
        token_ids = RaggedArray.of_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        # Arrow's allocator would otherwise retain the memory used by the intermediate arrays.
        pa.default_memory_pool().release_unused()
        return RaggedArray(
            token_ids.values,
            token_ids.offsets[np.searchsorted(boundaries, texts.offsets)],
        )

    def _word_bounds(self, texts: RaggedArray) -> np.ndarray:
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            is_boundary[1:-1] = self._cuts[
                np.ndarray(len(data) - 1, "<u2", data, strides=1)
            ]
        non_ascii = np.flatnonzero(data[:-1] > 127)
        is_boundary[non_ascii[_IN_WIDE_SPACE[data[non_ascii]]] + 2] = False
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        slots = self._slots(words)
        entry_indices = self._entries[slots]
        misses = np.flatnonzero(entry_indices < 0)
        entry_indices[misses] = self._words.count + np.arange(len(misses))
        for start in range(0, len(misses), _WORDS_PER_CALL):
            uncached_words = words.take(misses[start : start + _WORDS_PER_CALL])
            self._ids.extend(
                RaggedArray.of_lists(
                    pa.array(
                        self._encode_words(uncached_words.to_numpy(False).tolist()),
                        _IDS,
                    )
                )
            )
            self._words.extend(RaggedArray.of_bytes(uncached_words))
        # If new words collide on a slot, only one is indexed. The others are re-encoded on their next lookup.
        self._entries[slots[misses]] = entry_indices[misses]

        token_ids = self._ids.rows.lists().take(entry_indices)
        while (
            self._words.nbytes + self._ids.nbytes > _CACHE_BYTES
            or self._words.count > len(self._entries) // 2
        ):
            self._words.count = self._ids.count = self._words.count // 2
            self._entries[self._entries >= self._words.count] = -1
        return token_ids

    def _slots(self, words: pa.Array) -> np.ndarray:
        """Find each word's slot by linear probing, stopping at a matching or empty slot."""
        word_bytes = RaggedArray.of_bytes(words)
        cached_words = self._words.rows
        cached_words = pa.StringArray.from_buffers(
            len(cached_words),
            pa.py_buffer(cached_words.offsets),
            pa.py_buffer(cached_words.values),
        )
        slots = (
            hash_byte_ranges(
                word_bytes.values, word_bytes.offsets[:-1], word_bytes.lengths
            )
            % len(self._entries)
        ).astype(np.int64)
        pending = np.arange(len(words))
        while len(pending := pending[self._entries[slots[pending]] >= 0]):
            is_collision = pc.not_equal(
                cached_words.take(self._entries[slots[pending]]), words.take(pending)
            )
            pending = pending[is_collision.to_numpy(False)]
            slots[pending] = (slots[pending] + 1) % len(self._entries)
        return slots


class _RaggedBuffer:
    """Growable buffer of ``count`` variable-length rows, with spare capacity to avoid copying on every append."""

    def __init__(self, dtype: type) -> None:
        self._values = np.empty(0, dtype)
        self._offsets = np.zeros(1, np.int32)
        self.count = 0

    @property
    def rows(self) -> RaggedArray:
        return RaggedArray(
            self._values[: self._offsets[self.count]], self._offsets[: self.count + 1]
        )

    @property
    def nbytes(self) -> int:
        return self.rows.values.nbytes + self.count * self._offsets.itemsize

    def extend(self, new_rows: RaggedArray) -> None:
        end_offset = int(self._offsets[self.count])
        self._values = _written(self._values, end_offset, new_rows.values)
        self._offsets = _written(
            self._offsets, self.count, end_offset + new_rows.offsets
        )
        self.count += len(new_rows)


def _written(buffer: np.ndarray, offset: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``offset`` and return the buffer, reallocating it if they do not fit."""
    if offset + len(values) > len(buffer):
        existing = buffer[:offset]
        buffer = np.empty(2 * (offset + len(values)), buffer.dtype)
        buffer[:offset] = existing
    buffer[offset : offset + len(values)] = values
    return buffer


class TextEncoder:
    """Encoder that broadcasts a ``tokenizers`` vocabulary once and uses ``end_id`` as the end-of-text token.

    Token ids match ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.
    Special token strings in a text are encoded as special tokens, unless ``special_as_text`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        *,
        special_as_text: bool = False,
    ) -> None:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(tokenizer_json)
        vocabulary = config["model"]["vocab"]
        token_ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        self.end_id = end_id
        self.largest_id = max(
            end_id, *token_ids, *(token["id"] for token in config["added_tokens"])
        )
        self._special_as_text = special_as_text
        self._shared = spark.sparkContext.broadcast(
            {"definition": tokenizer_json, "cuts": _build_split_table(config)}
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without appending ``end_id``."""
        # Workers reuse a broadcast value across tasks, so a cache stored in it is reused too.
        worker_state = self._shared.value
        if "cache" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(worker_state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = self._special_as_text
            worker_state["cache"] = WordCache(
                partial(_encode_words, tokenizer), worker_state["cuts"]
            )
        return worker_state["cache"].encode(RaggedArray.of_bytes(texts))

    def encode_with_end(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, with ``end_id`` appended."""
        ids = self.encode(texts)
        return RaggedArray.of_lengths(
            np.insert(ids.values, ids.offsets[1:], self.end_id), ids.lengths + 1
        )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
    ]


def _build_split_table(config: dict) -> np.ndarray:
    """Allow splits before whitespace and between a letter and punctuation, or none for unsupported tokenizers."""
    can_split = np.zeros((256, 256), bool)
    if _supports_wordwise_encoding(config):
        can_split[0x21:, list(b" \t\r\n")] = True
        can_split[np.ix_(list(string.ascii_letters.encode()), list(PUNCTUATION))] = True
        for token in config["added_tokens"]:
            for byte_pair in pairwise(token["content"].encode()):
                can_split[byte_pair] = False
    return can_split


def _supports_wordwise_encoding(config: dict) -> bool:
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            splits_words = True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            splits_words = pattern == _WORD_PATTERN
        case _:
            splits_words = False
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        splits_words
        and not config["model"].get("dropout")
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    )
