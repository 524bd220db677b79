"""SentencePiece encoding and decoding, with byte offsets that map each piece to the original text."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable
from functools import partial
from hashlib import sha256
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from routebook.llm.arrays import RaggedArray, prefix_sums
from routebook.llm.character_map import SPACE_MARK, CharacterMap, Normalizer
from routebook.llm.frames import compute_arrow_columns, text_column
from routebook.llm.tokens import PUNCTUATION, WordCache
from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

_SLICE_BYTES = 2**21

# Protobuf field numbers for the model, trainer spec, normaliser spec and piece messages, in that order.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_PIECE_TEXT, _PIECE_TYPE = 1, 3
# Enum values for the model type and piece type.
_BPE, _USER_DEFINED, _BYTE = 2, 4, 6
# Later protobuf fields override earlier ones, so appending this disables a model's built-in normalisation.
_NO_NORMALISATION = bytes(
    [
        _NORMALIZER << 3 | 2,
        6,
        _CHARACTER_MAP << 3 | 2,
        0,
        _DUMMY_PREFIX << 3,
        0,
        _REMOVE_EXTRA_SPACES << 3,
        0,
    ]
)


def load_piece_model(spark: SparkSession, path: str) -> Broadcast:
    """Read a SentencePiece model file and broadcast it to the executors. Its size scales with the vocabulary."""
    return spark.sparkContext.broadcast({"model": Path(path).read_bytes()})


def encode_pieces(
    docs: DataFrame, model: Broadcast, *, add_begin: bool = False, add_end: bool = False
) -> DataFrame:
    """Encode ``text``, adding or replacing the token ``ids`` and their byte offsets, ``begins`` and ``ends``.

    The ids match SentencePiece's output for the whole text. Piece ``i`` maps to bytes ``begins[i]:ends[i]`` of
    the original UTF-8 text. If one character produces several pieces, the last gets its span and the others get
    empty spans, as do the BOS and EOS tokens. Null text is treated as empty. All rows, including duplicates,
    and all other columns are preserved, and empty input produces no rows. No shuffle is needed.

    The text is normalised by longest-prefix matching against the model's compiled character map, recording each
    byte's source offset. SentencePiece then segments it, and the piece boundaries are mapped back to the source.
    """
    encode = partial(_encode, model=model, add_begin=add_begin, add_end=add_end)
    schema = "ids array<int>, begins array<int>, ends array<int>"
    return docs.withColumns(
        compute_arrow_columns(encode, [text_column()], schema, _SLICE_BYTES)
    )


def decode_pieces(encoded: DataFrame, model: Broadcast) -> DataFrame:
    """Decode ``ids``, adding or replacing ``decoded``. Null ids are skipped, and a null array is treated as empty."""
    return encoded.withColumn("decoded", _text_from_ids(partial(_decode, model=model)))


def ids_digest() -> Column:
    """Return the hex SHA-256 of the token ``ids`` as space-separated decimals. Nulls are handled as in decoding."""
    return _text_from_ids(_digests)


class PieceEncoder:
    """A process-local encoder holding a model's normaliser and vocabulary."""

    def __init__(self, model: bytes) -> None:
        fields = _parse_protobuf_fields(model)
        trainer_spec, normalizer_spec = (
            dict(
                _parse_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError("the model must mark spaces at the start of its pieces")
        pieces = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        self._normalizer = Normalizer(
            (
                CharacterMap(normalizer_spec[_CHARACTER_MAP])
                if normalizer_spec.get(_CHARACTER_MAP)
                else None
            ),
            bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)),
            [
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_TYPE) == _USER_DEFINED
            ],
        )
        self.library = SentencePieceProcessor(model_proto=model + _NO_NORMALISATION)
        piece_texts = [
            piece[_PIECE_TEXT].replace(SPACE_MARK.encode(), b" ") for piece in pieces
        ]
        self._sizes = np.where(
            [piece.get(_PIECE_TYPE) == _BYTE for piece in pieces],
            1,
            list(map(len, piece_texts)),
        )
        # Only pre-split for BPE. Other models sum scores over the whole text, so splitting could change rounding.
        split_table = _build_split_table(piece_texts) & (
            trainer_spec.get(_MODEL_TYPE) == _BPE
        )
        self._cache = WordCache(partial(_segment_words, self.library), split_table)

    def encode(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Return the token ids of each text, with each token's start and end byte offsets in that text."""
        source = RaggedArray.of_bytes(texts)
        normalized = self._normalizer.apply(source)
        pieces = self._cache.encode(normalized.text)
        is_unknown = pieces.values < 0
        byte_lengths = np.where(
            is_unknown, -pieces.values, self._sizes.take(pieces.values, mode="clip")
        )
        begins = normalized.source[prefix_sums(byte_lengths)[:-1]]
        ends = np.roll(begins, -1)
        has_pieces = pieces.lengths > 0
        ends[pieces.offsets[1:][has_pieces] - 1] = normalized.source_ends[has_pieces]
        base_offsets = np.repeat(source.offsets[:-1].astype(np.int32), pieces.lengths)
        ids = RaggedArray(
            np.where(is_unknown, self.library.unk_id(), pieces.values), pieces.offsets
        )
        return ids, begins - base_offsets, ends - base_offsets


def _segment_words(
    processor: SentencePieceProcessor, words: list[str]
) -> list[list[int]]:
    """Encode normalised words as ids. Unknown pieces vary in size, so each is returned as its negated byte length."""
    segmented = processor.encode(words, num_threads=1)
    unk_id = processor.unk_id()
    for word, ids in zip(words, segmented):
        if unk_id in ids:
            piece_texts = (
                piece.replace(SPACE_MARK, " ").encode()
                for piece in processor.encode_as_pieces(word)
            )
            ids[:] = [
                -len(text) if token_id == unk_id else token_id
                for token_id, text in zip(ids, piece_texts)
            ]
    return segmented


def _build_split_table(piece_texts: list[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs between which text can be split.

    A split is allowed before a space or punctuation byte that is itself a piece, unless any piece contains the pair.
    """
    split_table = np.zeros((256, 256), bool)
    split_table[
        :, [byte for byte in b" " + PUNCTUATION if bytes([byte]) in piece_texts]
    ] = True
    for pair in {pair for text in piece_texts for pair in pairwise(text)}:
        split_table[pair] = False
    return split_table


def _encode(
    batch: pa.RecordBatch, model: Broadcast, add_begin: bool, add_end: bool
) -> list[pa.Array]:
    # Workers reuse broadcast values across tasks, so cache the encoder inside the broadcast value.
    if "encoder" not in model.value:
        model.value["encoder"] = PieceEncoder(model.value["model"])
    encoder = model.value["encoder"]
    ids, begins, ends = encoder.encode(batch["text"])
    columns, offsets = [ids.values, begins, ends], ids.offsets
    if add_end:
        text_lengths = RaggedArray.of_bytes(batch["text"]).lengths
        columns = list(
            map(
                np.insert,
                columns,
                [offsets[1:]] * 3,
                [encoder.library.eos_id(), text_lengths, text_lengths],
            )
        )
        offsets = offsets + np.arange(len(offsets))
    if add_begin:
        columns = list(
            map(
                np.insert, columns, [offsets[:-1]] * 3, [encoder.library.bos_id(), 0, 0]
            )
        )
        offsets = offsets + np.arange(len(offsets))
    return [RaggedArray(values, offsets).lists(np.int32) for values in columns]


def _text_from_ids(convert: Callable[[list[np.ndarray]], Iterable[str]]) -> Column:
    """Convert each row's ``ids`` to a string. Spark evaluates all such UDFs in one worker and sends the ids once."""

    def convert_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            convert([ids.values.drop_null().to_numpy() for ids in id_lists]),
            pa.string(),
        )

    return F.arrow_udf(convert_batch, "string")(
        F.coalesce(F.col("ids").cast("array<int>"), F.array())
    )


def _decode(id_lists: list[np.ndarray], model: Broadcast) -> Iterable[str]:
    if "decoder" not in model.value:
        model.value["decoder"] = SentencePieceProcessor(
            model_proto=model.value["model"]
        )
    return map(model.value["decoder"].decode, id_lists)


def _digests(id_lists: list[np.ndarray]) -> Iterable[str]:
    max_id = max((ids.max(initial=0) for ids in id_lists), default=0)
    # NumPy pads the shorter strings with null bytes, which are stripped before hashing.
    id_strings = np.array([b"%d " % token_id for token_id in range(max_id + 1)])
    return (
        sha256(id_strings.take(ids).tobytes().translate(None, b"\0")[:-1]).hexdigest()
        for ids in id_lists
    )


def _parse_protobuf_fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse a protobuf message into (field number, raw value) pairs."""
    stream, fields = io.BytesIO(message), []
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        value = (
            _read_varint(stream)
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
        )
        fields.append((field_number, value))
    return fields


def _read_varint(stream: io.BytesIO) -> int:
    value = 0
    for shift in count(step=7):
        continuation_bit, bits = divmod(stream.read(1)[0], 128)
        value |= bits << shift
        if not continuation_bit:
            return value
