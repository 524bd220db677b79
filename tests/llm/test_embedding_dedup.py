"""Test embedding deduplication against brute-force cosine similarity, and the quantizer's bias and error."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from routebook.llm import embedding_dedup
from routebook.llm.binary_codes import LEFT, RIGHT, Quantizer
from routebook.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpus import label_connected_components
from tests.support.compare import assert_same_rows


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>"
    )


def brute_force_cosine_clusters(vectors: np.ndarray) -> list[tuple]:
    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.95
    )
    labels = label_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, int(row.sum()) - 1, labels[vec_id], labels[vec_id] == vec_id)
        for vec_id, row in enumerate(adjacency)
    ]


@pytest.mark.parametrize("cosine", [0.0, 0.6, 0.95])
def test_estimates_are_unbiased_and_match_reported_standard_error(cosine):
    pair = np.zeros((2, 64))
    pair[0, 0], pair[1, :2] = 1, (cosine, math.sqrt(1 - cosine**2))
    z_scores = []
    for seed in range(400):
        quantizer = Quantizer(64, seed)
        codes = quantizer.encode(pair)
        left = quantizer.decode(codes[:1], LEFT)
        right = quantizer.decode(codes[1:], RIGHT)
        z_scores.append(
            (
                (left.inner_products(right) - cosine)
                / left.standard_errors(right, cosine)
            ).item()
        )
    assert np.mean(z_scores) == pytest.approx(0, abs=0.15)
    assert np.std(z_scores) == pytest.approx(1, abs=0.15)


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((500, 48))
    # Pairs near the threshold, a cluster containing a third of the rows, and exact and scaled duplicates.
    near_threshold = base[:150] + 0.33 * rng.standard_normal((150, 48))
    cluster = base[200] + 0.22 * rng.standard_normal((350, 48))
    vectors = rng.permutation(
        np.vstack([base, near_threshold, cluster, cluster[[0] * 30], 2 * base[:9]])
    ).astype(np.float32)

    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors), bucket_size=40, block_size=120
    )
    assert_same_rows(result, brute_force_cosine_clusters(vectors))


def test_dense_clusters_are_counted_exactly_without_self_join(spark, monkeypatch):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((100, 48))
    # A large cluster with exact duplicates, a small one near its similarity threshold, and outliers around both.
    large_cluster = base[0] + 0.02 * rng.standard_normal((1000, 48))
    small_cluster = (
        base[0] + 0.32 * rng.standard_normal(48) + 0.02 * rng.standard_normal((70, 48))
    )
    outliers = base[0] + np.linspace(0.1, 0.4, 40)[:, None] * rng.standard_normal(
        (40, 48)
    )
    vectors = rng.permutation(
        np.vstack([base, large_cluster, large_cluster[:20], small_cluster, outliers])
    ).astype(np.float32)

    captured_tiles = []
    make_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: captured_tiles.append(make_tiles(*args)) or captured_tiles[0],
    )
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors), bucket_size=100, block_size=50
    )
    assert_same_rows(result, brute_force_cosine_clusters(vectors))
    # Self-joining the large cluster would replicate each of its vectors to 20 tiles per band.
    assert (
        captured_tiles[0]
        .groupBy("vec_id", "band")
        .count()
        .agg(F.avg("count"))
        .first()[0]
        < 6
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ] * 2
    duplicate_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300]),
        (22, [1e-300, 1e-302]),
        (23, [1.0, -0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *duplicate_rows,
        (24, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn(
        "digest", F.lit("mine")
    )
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), 24, None]
    ]
    assert_same_rows(
        find_near_duplicate_vectors(df),
        expected_singletons
        + [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicate_rows],
    )
    assert find_near_duplicate_vectors(df.limit(0)).isEmpty()
