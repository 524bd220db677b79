"""Tests that packing preserves every token exactly once, respects all limits, and uses few sequences."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from routebook.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    pack_texts,
)
from routebook.llm.tokens import TextEncoder, resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support.compare import to_pandas_df, to_sorted_tuples

EXAMPLES_SCHEMA = "doc_id long, ids array<int>, loss_mask array<boolean>"


def assert_within_limits(pieces_pdf: pd.DataFrame, limits: SequenceLimits) -> None:
    by_sequence = pieces_pdf.sort_values("offset").groupby("sequence_id")
    assert (by_sequence.length.cumsum() - pieces_pdf.length).eq(pieces_pdf.offset).all()
    assert by_sequence.length.sum().max() <= limits.tokens
    assert by_sequence.loss_tokens.sum().max() <= limits.loss_tokens
    assert by_sequence.size().max() <= limits.segments
    by_doc = pieces_pdf.sort_values("start").groupby("doc_id")
    assert (by_doc.length.cumsum() - pieces_pdf.length).eq(pieces_pdf.start).all()
    assert by_doc.length.transform("sum").eq(pieces_pdf.doc_tokens).all()


def reassemble_examples(
    pieces_pdf: pd.DataFrame, column: str, dtype: str
) -> list[list]:
    by_doc = pieces_pdf.sort_values("start").groupby("doc_id")[column]
    return [np.frombuffer(b"".join(parts), dtype).tolist() for _, parts in by_doc]


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(64, 99, 64),
        SequenceLimits(64, 3, 64),
        SequenceLimits(64, 6, 20),
        SequenceLimits(64, 8, 48, 2),
    ],
)
def test_packs_efficiently_within_limits(spark, limits):
    rng = np.random.default_rng(0)
    sizes = [*rng.integers(1, 30, 400), 64, 65, 1000]
    ids = [rng.integers(0, 2**31, size).tolist() for size in sizes]
    masks = [(np.arange(size) >= rng.integers(size)).tolist() for size in sizes]
    examples_df = spark.createDataFrame(
        list(zip(range(len(ids)), ids, masks)), EXAMPLES_SCHEMA
    ).coalesce(2)
    pieces_pdf = to_pandas_df(pack_examples(examples_df, limits))

    assert_within_limits(pieces_pdf, limits)
    assert reassemble_examples(pieces_pdf, "ids", "<u4") == ids
    assert reassemble_examples(pieces_pdf, "loss_mask", "?") == masks
    lower_bounds = (
        sum(sizes) / limits.tokens,
        sum(map(sum, masks)) / limits.loss_tokens,
        len(pieces_pdf) / limits.segments,
    )
    assert pieces_pdf.sequence_id.nunique() <= 1.2 * max(lower_bounds)
    if limits.max_gap is None:
        split_doc_ids = set(pieces_pdf.query("start > 0").doc_id)
        assert split_doc_ids == {
            i
            for i, mask in enumerate(masks)
            if len(mask) > 64 or sum(mask) > limits.loss_tokens
        }


def test_packs_examples_with_complementary_loss_token_counts_together(spark):
    rows = [
        (doc_id, [doc_id] * 4, [i < loss_tokens for i in range(4)])
        for doc_id, loss_tokens in enumerate([1, 1, 3, 3])
    ]
    pieces_df = pack_examples(
        spark.createDataFrame(rows[::-1], EXAMPLES_SCHEMA).coalesce(1),
        SequenceLimits(8, 8, 4),
    )
    assert to_sorted_tuples(pieces_df.select("sequence_id", "offset", "doc_id")) == [
        (0, 0, 2),
        (0, 4, 0),
        (1, 0, 3),
        (1, 4, 1),
    ]


def test_handles_nulls_duplicates_and_padding(spark):
    rows = [
        (None, [7, None, 9], [False]),
        (1, [5, 6], None),
        (1, [5, 6], None),
        (2, None, None),
        (3, [], []),
    ]
    examples_df = spark.createDataFrame(rows, EXAMPLES_SCHEMA).coalesce(1)
    limits = SequenceLimits(6, 2, 6)
    pieces_df = pack_examples(examples_df.withColumn("part", F.lit("mine")), limits)
    sequences = (
        assemble_sequences(pieces_df, limits, pad_id=1).orderBy("sequence_id").collect()
    )
    assert [
        (lengths, np.frombuffer(ids, "<u4").tolist(), list(mask))
        for _, lengths, ids, mask in sequences
    ] == [
        ([3, 2], [7, 0, 9, 5, 6, 1], [0, 1, 1, 1, 1, 0]),
        ([2], [5, 6], [1, 1]),
    ]
    assert pack_examples(examples_df.where("doc_id > 1")).isEmpty()
    assert pack_examples(examples_df.limit(0)).isEmpty()


def test_encodes_full_texts_and_masks_prompts_from_loss(spark):
    path = resolve_vocabulary_path("word_bpe_49k.json")
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(0, 20_000))]
    docs_df = documents(spark, enumerate(texts)).withColumn(
        "ask", F.when(F.col("doc_id") % 2 == 1, "say it")
    )
    limits = SequenceLimits(256, 4, 200)
    pieces_pdf = to_pandas_df(
        pack_texts(docs_df, TextEncoder(spark, path, end_id=1), limits, prompt="ask")
    )

    tokenizer = Tokenizer.from_file(path)
    prompts = [
        tokenizer.encode("say it" * (i % 2), add_special_tokens=False).ids
        for i in range(len(texts))
    ]
    answers = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert_within_limits(pieces_pdf, limits)
    assert reassemble_examples(pieces_pdf, "ids", "<u4") == [
        prompt + answer for prompt, answer in zip(prompts, answers)
    ]
    assert reassemble_examples(pieces_pdf, "loss_mask", "u1") == [
        [0] * len(p) + [1] * len(a) for p, a in zip(prompts, answers)
    ]
