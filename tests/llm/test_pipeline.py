"""Tests for the corpus pipeline, where each stage processes the previous stage's output."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import generate_words
from tests.support.compare import assert_same_rows, to_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_document(
    doc_id: int | None, words: list[str], lang: str | None = "xx"
) -> tuple:
    return doc_id, " ".join(words), lang, None, len(" ".join(words))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original_words = generate_words(1, 300)
    unique_words = generate_words(2, 200)
    other_words = generate_words(3, 20_000)
    clean_docs = [
        make_document(1, original_words),
        make_document(4, other_words, None),
        make_document(None, generate_words(4, 20)),
    ]
    partial_overlap_doc = make_document(3, original_words[:60] + unique_words)
    full_overlap_doc = make_document(7, other_words[:55] + original_words[100:160])
    duplicate_docs = [
        clean_docs[0],
        make_document(2, [*original_words[:-1], "changed"]),
    ]
    non_alpha_docs = [
        make_document(0, ["12", "34"]),
        make_document(5, []),
        (6, None, None, None, None),
    ]
    unknown_lang_doc = make_document(8, ["совершенно", "незнакомый", "алфавит"], None)
    rows = [
        *clean_docs,
        partial_overlap_doc,
        full_overlap_doc,
        *duplicate_docs,
        *non_alpha_docs,
        unknown_lang_doc,
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit(1) for name in ("row", "removed_words")}
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    pieces_df = corpus_pipeline.run(spark, str(tmp_path), output_dir=f"{tmp_path}/out")

    expected_by_stage = [
        rows[:-4],
        [*clean_docs, partial_overlap_doc, full_overlap_doc],
        [*clean_docs, make_document(3, unique_words)],
    ]
    for (name, _), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_df.dtypes == docs_df.dtypes
        assert_same_rows(stage_df, [(*row, 1, 1) for row in expected])
    completeness_df = pieces_df.groupBy("doc_id").agg(
        F.sum("length") == F.max("doc_tokens")
    )
    assert to_sorted_tuples(completeness_df) == [
        (None, True),
        (1, True),
        (3, True),
        (4, True),
    ]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_language_filter_keeps_all_documents_when_none_are_labeled(spark):
    docs_df = spark.createDataFrame(
        [make_document(1, ["word"], None)], DOCUMENTS_SCHEMA
    )
    assert corpus_pipeline.filter_by_language(spark, docs_df, "").count() == 1
