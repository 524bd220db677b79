"""Tests that token IDs, spans and decoded text match the SentencePiece library."""

from __future__ import annotations

from hashlib import sha256
from importlib.resources import files
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from routebook.llm.pieces import (
    PieceEncoder,
    decode_pieces,
    encode_pieces,
    ids_digest,
    load_piece_model,
)
from routebook.llm.tokens import resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words

MODEL = "piece_bpe_32k.model"
FRAGMENTS = [*"aeT1., \n\t\x01éﬁ①㍿ｶﾞ¨▁̣́ ​　🫠", "  ", "the", "각", "<ﬁ>"]


def make_model_variant(
    character_map: str | None,
    dummy_prefix: bool,
    remove_extra_whitespace: bool,
    byte_fallback: bool,
) -> bytes:
    """Return the serialized model with a custom normalizer, a user-defined symbol and optional byte fallback."""
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    model.ParseFromString(Path(resolve_vocabulary_path(MODEL)).read_bytes())
    if character_map:
        charsmap_path = files("sentencepiece") / "package_data" / f"{character_map}.bin"
        model.normalizer_spec.precompiled_charsmap = charsmap_path.read_bytes()
    (
        model.normalizer_spec.add_dummy_prefix,
        model.normalizer_spec.remove_extra_whitespaces,
    ) = (dummy_prefix, remove_extra_whitespace)
    model.pieces.add(piece="<ﬁ>", type="USER_DEFINED")
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    return model.SerializeToString()


@pytest.mark.parametrize(
    "settings",
    [
        (None, True, False, True),
        (None, False, True, False),
        ("nmt_nfkc", True, True, True),
        ("nfkc_cf", True, False, False),
        ("nmt_nfkc_cf", False, False, True),
    ],
)
def test_ids_and_spans_match_sentencepiece(settings):
    model = make_model_variant(*settings)
    rng = np.random.default_rng(0)
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choice(FRAGMENTS, size % 10)) for size in range(3000)
    ]
    processor = SentencePieceProcessor(model_proto=model)
    ids, begins, ends = PieceEncoder(model).encode(pa.array(texts))
    for text, start, stop in zip(texts, ids.offsets, ids.offsets[1:]):
        expected = [
            (piece.id, piece.begin, piece.end)
            for piece in processor.encode_as_proto(text).pieces
        ]
        assert (
            list(
                zip(
                    *(
                        column[start:stop].tolist()
                        for column in (ids.values, begins, ends)
                    )
                )
            )
            == expected
        ), text


def test_round_trip_on_spark(spark):
    processor = SentencePieceProcessor(resolve_vocabulary_path(MODEL))
    model = load_piece_model(spark, resolve_vocabulary_path(MODEL))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(0, 20_000))]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"ids": F.lit("replaced"), "decoded": F.lit(0)}
    )
    result = decode_pieces(
        encode_pieces(docs_df, model, add_begin=True, add_end=True), model
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        text_bytes = (row.text or "").encode()
        assert row.ids == processor.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.decoded == processor.decode(row.ids)
        assert (
            b"".join(text_bytes[begin:end] for begin, end in zip(row.begins, row.ends))
            == text_bytes
        )


def test_nulls_and_empty_tables(spark):
    model = load_piece_model(spark, resolve_vocabulary_path(MODEL))
    encoded_df = spark.createDataFrame(
        [(None,), ([],), ([272, None],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_pieces(encoded_df, model).collect()] == [
        "",
        "",
        "the",
    ]
    assert encode_pieces(documents(spark, [(1, None)]), model).first().ids == []
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_hashes_and_decodes_ids_in_one_udf_pass(spark):
    id_lists = [[], [0], [9, 10, 31_999, 100, 2]]
    encoded_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    audit_df = decode_pieces(
        encoded_df, load_piece_model(spark, resolve_vocabulary_path(MODEL))
    ).withColumn("digest", ids_digest())
    assert (
        audit_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    expected = [
        sha256(" ".join(map(str, ids)).encode()).hexdigest() for ids in id_lists
    ]
    assert [row.digest for row in audit_df.collect()] == expected
