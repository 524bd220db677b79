"""Tests for passage deduplication against a brute-force word n-gram lookup."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from routebook.llm.passages import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, split_words
from tests.support.compare import to_sorted_tuples


def assert_matches_brute_force(
    spark, rows: list[tuple], min_words: int, head_words: int
) -> int:
    """Check passage removal against an index of all n-grams and return the number of words removed."""

    def get_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_ids.update(dict.fromkeys(get_ngrams(split_words(text)), doc_id))

    docs_df = documents(spark, rows).withColumns(
        {"spans": F.col("text"), "version": F.lit(1), "removed_words": F.lit("")}
    )
    deduped_df = remove_repeated_passages(
        docs_df, min_words=min_words, head_words=head_words
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "spans",
        "version",
        "removed_words",
        "removed_spans",
    ]
    result = deduped_df.collect()
    assert len(result) == len(rows)
    for row in result:
        words = split_words(row.spans)
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if row.doc_id is not None and first_doc_ids[ngram] < row.doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(min_words)
        }
        assert [i for span in row.removed_spans for i in range(*span)] == sorted(
            removed_positions
        )
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert row.removed_words == len(removed_positions)
        assert removed_positions or row.text == row.spans
    return sum(row.removed_words for row in result)


def test_removes_only_duplicate_passages_of_at_least_min_words(spark):
    passage = generate_words(0, 200)
    long_passage = generate_words(1, 70_000)
    parts = [
        passage,
        passage[10:59],
        passage[10:60],
        passage[100:],
        long_passage[30_000:30_070],
        generate_words(2, 60) * 2,
    ]
    texts = [
        " ".join(generate_words(10 + i, i * 7) + part + generate_words(20 + i, 30))
        for i, part in enumerate(parts)
    ]
    texts += [" ".join(long_passage), "\n ".join(passage), *EDGE_CASE_TEXTS]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (2, texts[2]),
        (2, texts[3]),
        (None, texts[0]),
    ]
    assert (
        assert_matches_brute_force(spark, rows, 50, 20)
        == 50 + 151 + 70 + 200 + 50 + 100
    )


@pytest.mark.parametrize(("min_words", "head_words"), [(12, 3), (10, 10)])
def test_removes_dense_duplicates_across_partitions_and_batches(
    spark, configure, as_on_a_cluster, min_words, head_words
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = random.Random(min_words)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(80)]
    rows = list(enumerate(texts + [texts[5]] * 40 + ["a " * 50] * 2))
    assert assert_matches_brute_force(spark, rows, min_words, head_words) > 0


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, " x\ta  b\nc \n y  a b c ")])
    deduped_df = remove_repeated_passages(docs_df, min_words=3, head_words=2)
    assert to_sorted_tuples(deduped_df.select("doc_id", "text")) == [
        (1, "a b c"),
        (2, " x\ty  "),
    ]


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
