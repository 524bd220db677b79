"""Test the jobs on the sample tables against reference libraries and brute-force results."""

from __future__ import annotations

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from routebook.llm import jobs
from routebook.llm.__main__ import main
from routebook.llm.tokens import resolve_vocabulary_path
from tests.llm.corpus import brute_force_duplicate_clusters, reference_token_ids
from tests.support.compare import assert_same_rows, to_pandas_df


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_text_duplicates_match_brute_force(spark, sample_dir, texts):
    clusters = jobs.text_duplicates(spark, sample_dir)
    assert [dtype for _, dtype in clusters.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_same_rows(clusters, brute_force_duplicate_clusters(list(texts.items())))


def test_round_trip_digests_match_sentencepiece(spark, sample_dir, texts):
    tokenizer = SentencePieceProcessor(resolve_vocabulary_path("piece_bpe_32k.model"))
    expected = []
    for doc_id, ids in zip(texts, tokenizer.encode(list(texts.values()), add_eos=True)):
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), tokenizer.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(jobs.piece_round_trip(spark, sample_dir), expected)


def test_packed_chunks_match_document_token_ids(spark, sample_dir, texts):
    ids = dict(
        zip(
            texts,
            reference_token_ids(
                resolve_vocabulary_path("word_bpe_49k.json"), list(texts.values())
            ),
        )
    )
    chunks = to_pandas_df(jobs.packed_documents(spark, sample_dir))
    for chunk in chunks.itertuples():
        doc_token_ids = [*ids[chunk.doc_id], 1]
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(doc_token_ids),
            checksum(doc_token_ids[chunk.start :][: chunk.length]),
        )
    assert chunks.length.sum() == sum(map(len, ids.values())) + len(ids)
    assert chunks.length.sum() / (2048 * chunks.sequence_id.nunique()) > 0.99


@pytest.mark.usefixtures("spark")
def test_token_corpus_cli(sample_dir, texts, tmp_path):
    assert (
        main(
            [
                "token_corpus",
                sample_dir,
                "--output",
                str(tmp_path),
                "--save",
                f"{tmp_path}/places",
            ]
        )
        == 0
    )
    ids = [
        [*doc_token_ids, 0]
        for doc_token_ids in reference_token_ids(
            resolve_vocabulary_path("byte_bpe_50k.json"), list(texts.values())
        )
    ]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert_same_rows(pq.read_table(tmp_path / "places"), expected)


def test_nearest_embeddings(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    similarities = vectors[::50] @ vectors.T / np.linalg.norm(vectors, axis=1)
    expected_pairs = {
        (50 * query_idx, vec_id)
        for query_idx, row in enumerate(np.argsort(-similarities))
        for vec_id in row[1:6]
    }
    result = jobs.nearest_embeddings(spark, sample_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert len(
        expected_pairs & {(row.query_id, row.vec_id) for row in result.collect()}
    ) >= 0.98 * len(expected_pairs)
