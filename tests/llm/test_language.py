"""Test language identification: held-out accuracy, reference naive Bayes scores and edge cases."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from routebook.llm.jobs import document_languages
from routebook.llm.language import (
    NGrams,
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from tests.llm.corpus import documents
from tests.support.compare import to_pandas_df, to_sorted_tuples

# Training data for two synthetic languages.
LABELLED_TEXTS = [
    ("aba abba Baa", "ab"),
    ("bab ab", "ab"),
    ("bab ab", "ab"),
    ("xyé, YÉ ab", "xy"),
    ("qq", None),
    ("1", "no"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        spark.createDataFrame(
            [*LABELLED_TEXTS, (None, "no")], "text string, lang string"
        )
    )


def ngrams(text: str) -> list[str]:
    padded = (
        " "
        + " ".join(
            "".join(char if char.isalpha() else " " for char in text.lower()).split()
        )
        + " "
    )
    return [
        padded[i : i + size]
        for size in (1, 2, 3)
        for i in range(len(padded) - size + 1)
    ]


def test_held_out_accuracy(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out = to_pandas_df(
        document_languages(spark, sample_dir).join(labels, "doc_id")
    ).query("held_out")
    assert 150 < len(held_out) < 250
    assert (held_out.lang == held_out.lang_pred).mean() >= 0.97
    assert held_out.score.between(0, 1).all()


def test_scores_match_naive_bayes_without_feature_hashing(spark, model):
    counts = {
        lang: Counter(
            g for text, label in LABELLED_TEXTS if label == lang for g in ngrams(text)
        )
        for lang in ("ab", "xy")
    }
    vocab = set().union(*counts.values())
    texts = ["a", "É x", "ab-xy!", "中", "b y", "ab " * 100_000 + "xyé " * 200_000]
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        doc_counts, log_joint = Counter(ngrams(row.text)), {
            "ab": math.log(3 / 4),
            "xy": math.log(1 / 4),
        }
        for lang, lang_counts in counts.items():
            log_joint[lang] += (
                sum(
                    doc_counts[g]
                    * math.log(
                        (lang_counts[g] + 0.1)
                        / (lang_counts.total() + 0.1 * len(vocab))
                    )
                    for g in vocab
                )
                / 3
            )
        best_lang = max(log_joint, key=log_joint.get)
        assert row.lang_pred == best_lang
        assert row.score == pytest.approx(
            1
            / sum(
                math.exp(value - log_joint[best_lang]) for value in log_joint.values()
            ),
            rel=1e-5,
        )


def test_counts_each_ngram_once_in_long_texts():
    texts = ["ab", "c" * (2**18 - 7), "d", "ef " * 200_000]
    featurizer = NGrams()
    ngram_counts = sum(
        rows.where(rows.values < featurizer.buckets).lengths
        for rows in featurizer.of(pa.array(texts))
    )
    assert ngram_counts.tolist() == [len(ngrams(text)) for text in texts]


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    rows = [(1, None), (2, ""), (3, "12 ½ ?́"), (None, "abba"), (None, "abba")]
    docs = documents(spark, rows).withColumns({"score": F.lit("mine"), "row": F.lit(0)})
    predictions = to_sorted_tuples(
        identify_languages(docs, model).select(
            "doc_id", "lang_pred", F.col("score") > 0
        )
    )
    assert predictions == [(None, "ab", True)] * 2 + [
        (doc_id, "und", False) for doc_id in (1, 2, 3)
    ]
    assert (
        to_sorted_tuples(filter_by_language_confidence(docs, model))
        == [(None, "abba", "mine", 0)] * 2
    )


def test_rejects_unseen_script_despite_high_score(spark, model):
    docs = documents(
        spark,
        [
            (1, "abba aba"),
            (2, "совершенно незнакомый алфавит"),
            (3, "完全に知らない文字で書く"),
        ],
    )
    predictions = to_pandas_df(identify_languages(docs, model)).sort_values("doc_id")
    assert (predictions.score > 0.5).all()
    space_ratios = [
        ngrams(text).count(" ") / len(ngrams(text)) for text in predictions.text[1:]
    ]
    assert predictions.familiar.tolist() == pytest.approx([1, *space_ratios])
    assert to_sorted_tuples(filter_by_language_confidence(docs, model)) == [
        (1, "abba aba")
    ]


def test_handles_ties_empty_training_data_and_too_many_labels(spark):
    docs = spark.createDataFrame(
        [("same", "b"), ("same", "a")], "text string, lang string"
    )
    for train_df, expected in ((docs, ("a", 0.5)), (docs.limit(0), ("und", 0.0))):
        predictions = identify_languages(docs, train_language_model(train_df))
        assert (
            to_sorted_tuples(predictions.select("lang_pred", "score")) == [expected] * 2
        )
    assert identify_languages(docs.limit(0), train_language_model(docs)).isEmpty()
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(docs, max_languages=1)
