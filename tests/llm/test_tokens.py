"""Tests for cached per-word tokenization, Elias-Fano encoding and token file round trips."""

from __future__ import annotations

import io
import json
import math
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routebook.llm import tokens
from routebook.llm.arrays import RaggedArray
from routebook.llm.elias_fano import EliasFano
from routebook.llm.token_files import Shard, read_token_files, write_token_files
from routebook.llm.tokens import TextEncoder, resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_words,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [*"aBs1.,!' \n\t\r\x0b\x1féàΣ \u0085́ 　🫠", "  ", "'ll", "<|endoftext|>"]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_cached_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 20_000)
    rng = np.random.default_rng(0)
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choice(FRAGMENTS, size % 12)) for size in range(6000)
    ]
    encoder = TextEncoder(spark, resolve_vocabulary_path(name), end_id=0)
    encoded = [
        ids.tolist()
        for start in range(0, len(texts), 500)
        for ids in encoder.encode(pa.array(texts)[start:][:500])
    ]
    assert encoded == reference_token_ids(resolve_vocabulary_path(name), texts)


def make_byte_cache() -> tokens.WordCache:
    """Return a word cache that splits before spaces and uses each word's bytes as its token IDs."""
    split_table = np.zeros((256, 256), bool)
    split_table[:, ord(" ")] = True
    return tokens.WordCache(
        lambda words: [list(word.encode()) for word in words], split_table
    )


def test_encoding_short_text_does_not_copy_large_cache():
    cache = make_byte_cache()
    pool = pa.default_memory_pool()
    cache.encode(RaggedArray.of_bytes(pa.array([" ".join(map(str, range(200_000)))])))
    allocated_before = pool.total_bytes_allocated()
    assert cache.encode(
        RaggedArray.of_bytes(pa.array([" 7 new"]))
    ).values.tolist() == list(b" 7 new")
    assert pool.total_bytes_allocated() - allocated_before < 100_000


def test_cache_returns_correct_ids_on_slot_collisions(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 64)
    cache = make_byte_cache()
    rng = np.random.default_rng(0)
    for size in range(200):
        text = " ".join(map(str, rng.integers(0, 90, size % 70)))
        assert cache.encode(
            RaggedArray.of_bytes(pa.array([text]))
        ).values.tolist() == list(text.encode())


def test_unrecognized_tokenizer_config_falls_back_to_full_text_encoding(
    spark, tmp_path
):
    config = json.loads(
        Path(resolve_vocabulary_path(BYTE_LEVEL)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    encoded = TextEncoder(spark, str(path), end_id=0).encode(
        pa.array(EDGE_CASE_TEXTS[1:])
    )
    assert [ids.tolist() for ids in encoded] == reference_token_ids(
        str(path), EDGE_CASE_TEXTS[1:]
    )


def test_special_tokens_can_be_encoded_as_plain_text(spark):
    encoder = TextEncoder(
        spark, resolve_vocabulary_path(BYTE_LEVEL), end_id=0, special_as_text=True
    )
    assert len(encoder.encode(pa.array(["<|endoftext|>"])).values) > 1


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)),
    st.integers(1, 90),
    st.data(),
)
def test_elias_fano_selects_any_range(values, repeats, data):
    sorted_values = sorted(values * repeats)
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(sorted_values, np.uint64)).to_bytes())
    )
    start, stop = sorted(
        data.draw(st.integers(0, len(sorted_values))) for _ in range(2)
    )
    assert encoded.select(0, len(sorted_values)).tolist() == sorted_values
    assert encoded.select(start, stop).tolist() == sorted_values[start:stop]


def test_elias_fano_size_is_near_optimal():
    offsets = np.random.default_rng(0).integers(1, 3000, 100_000).cumsum()
    assert 8 * len(EliasFano.encode(offsets).to_bytes()) / len(
        offsets
    ) < 2.2 + math.log2(offsets[-1] / len(offsets))


def test_token_files_round_trip(spark, as_on_a_cluster, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(seed, 30)) for seed in range(40)),
        " ".join(generate_words(0, 20_000)),
    ]
    rows = [
        *zip(range(900, 0, -7), texts),
        (None, "b"),
        (None, "a"),
        (5, "b"),
        (5, "a"),
        (5, "a"),
    ]
    rows += [(-(2**63), "least"), (2**63 - 1, "greatest")]
    output_dir = str(tmp_path / "my corpus")
    encoder = TextEncoder(spark, resolve_vocabulary_path(BYTE_LEVEL), end_id=0)
    docs_df = documents(spark, rows).withColumns(
        {"part": F.lit("mine"), "start": F.lit(0)}
    )
    shards = (
        write_token_files(docs_df, encoder, output_dir, shard_tokens=500)
        .orderBy("start")
        .collect()
    )
    Path(output_dir, "shard-of-a-lost-attempt.bin").write_bytes(b"\1\2")

    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    id_lists = [
        [*ids, 0]
        for ids in reference_token_ids(
            resolve_vocabulary_path(BYTE_LEVEL), [text for _, text in rows]
        )
    ]
    starts = accumulate(map(len, id_lists), initial=0)
    expected = [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(rows, starts, id_lists)
    ]
    assert (
        list(map(tuple, read_token_files(spark, output_dir).orderBy("start").collect()))
        == expected
    )

    assert len(shards) > 8
    assert np.concatenate(
        [np.fromfile(f"{output_dir}/{row.name}.bin", "<u2") for row in shards]
    ).tolist() == sum(id_lists, [])
    last_shard = Shard.open(output_dir, shards[-1].name)
    assert (
        last_shard.ids(len(last_shard) - 1, len(last_shard)).values.tolist()
        == id_lists[-1]
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, encoder, output_dir)


def test_empty_table_produces_empty_corpus(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        TextEncoder(spark, resolve_vocabulary_path(BYTE_LEVEL), end_id=0),
        str(tmp_path),
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
