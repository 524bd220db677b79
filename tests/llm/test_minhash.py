"""Test MinHash near-duplicate clusters against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from routebook.llm.classes import compute_components
from routebook.llm.minhash import (
    deduplicate_by_cluster,
    cluster_near_duplicates,
    compute_shingle_sets,
    compute_signatures,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_duplicate_clusters,
    documents,
    generate_words,
    label_connected_components,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("routebook.llm.minhash._BLOCK_SHINGLES", 4000)
    rng = random.Random(0)
    base = generate_words(1, 120)
    passage = generate_words(2, 80)
    long_doc = generate_words(3, 60_000)
    word_lists = [
        base[:32],
        base[:25],
        base[40:71],
        base[40:64],
        long_doc,
        long_doc[:-5000],
        ["ONE", "Two"],
        ["one", "two"],
        ["É"],
    ]
    # Edited copies on both sides of the threshold, a chain of overlapping documents, and documents sharing a passage.
    for copy_idx in range(60):
        edit_positions = set(rng.sample(range(120), rng.randint(0, 5)))
        word_lists.append(
            [
                f"{word}{copy_idx}" if i in edit_positions else word
                for i, word in enumerate(base)
            ]
        )
    word_lists += [
        generate_words(4, 400)[start : start + 100] for start in range(0, 300, 10)
    ]
    word_lists += [
        passage + generate_words(100 + suffix_len, suffix_len)
        for suffix_len in range(8, 70)
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["é", "a a a a a a a a", "A a a\na a"]
    )
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows)),
        brute_force_duplicate_clusters(rows),
    )


def test_finds_duplicate_pair_when_neither_matches_bucket_representative(spark):
    rows = []
    for group in range(40):
        base = generate_words(group, 100)
        word_lists = [base + generate_words(100 + group, 40), base, base[:-1]]
        rows += [(3 * group + i, " ".join(words)) for i, words in enumerate(word_lists)]
    signatures = compute_signatures(
        compute_shingle_sets(pa.array([text for _, text in rows]), 5), 2
    ).reshape(40, 3, 2)
    assert (signatures == signatures[:, :1]).all(axis=(1, 2)).sum() > 10
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows), bands=2, band_size=1),
        brute_force_duplicate_clusters(rows),
    )


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (2, "a b"),
        (2, "a b"),
        (3, "A B"),
        (3, "c"),
        (4, "c"),
        (5, None),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("kept", "count", "digest")}
    )
    clusters = cluster_near_duplicates(docs)
    expected_duplicates = [(None, 1, None, True), (2, 1, 2, True), (3, 1, 2, False)] * 2
    assert_same_rows(
        clusters, [*expected_duplicates, (4, 1, 2, False), (5, 0, 5, True)]
    )
    assert_same_rows(
        deduplicate_by_cluster(docs, clusters),
        [(*row, *["mine"] * 3) for row in [*rows[:3], rows[-1]]],
    )


def test_empty_table(spark):
    assert to_sorted_tuples(cluster_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize("size", [4, 40, 400])
def test_signature_match_rate_approximates_jaccard_similarity(size):
    texts = [
        " ".join(generate_words(seed, 4 + num_shingles))
        for seed in range(300)
        for num_shingles in (size, size * 3 // 4)
    ]
    signatures = compute_signatures(compute_shingle_sets(pa.array(texts), 5), 128)
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.75, abs=0.01)


def test_connected_components_with_multilevel_contraction(spark, as_on_a_cluster):
    edges = [
        *pairwise(range(40, 10, -1)),
        *((100, leaf) for leaf in range(50, 100)),
        (7, 7),
    ]
    components = compute_components(
        spark.createDataFrame(edges, "a long, b long"), "node", links_per_task=10
    )
    assert_same_rows(
        components,
        label_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )
