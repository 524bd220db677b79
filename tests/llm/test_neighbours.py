"""Test graph-based nearest neighbour search against brute-force search."""

from __future__ import annotations

import logging
import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from routebook.llm.blocks import deserialize_messages
from routebook.llm.graph_steps import BeamSearch, BlockLayout, sample_random_edges
from routebook.llm.neighbours import build_graph, search_graph
from tests.support.compare import assert_same_rows, to_pandas_df

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def cosine_similarity_matrix(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    unit_queries, unit_vectors = (
        matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
        for matrix in (queries, vectors)
    )
    return unit_queries @ unit_vectors.T


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((2100, 16))
    # A third of the rows form one dense cluster. The last 100 queries are not in the index.
    cluster = base[0] + 0.001 * rng.standard_normal((1000, 16))
    vectors = np.vstack([cluster, base]).astype(np.float32)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    graph = build_graph(df.where("vec_id < 3000"), degree=12, block_size=1000)
    result = to_pandas_df(
        search_graph(graph, df.where("vec_id % 30 = 0 OR vec_id >= 3000"), beam=24)
    )

    exact_scores = cosine_similarity_matrix(vectors, vectors[:3000])
    np.fill_diagonal(exact_scores, -2)
    assert (
        result.groupby("query_id")["rank"].agg(sorted).tolist()
        == [[1, 2, 3, 4, 5]] * 200
    )
    assert result.score.tolist() == pytest.approx(
        exact_scores[result.query_id, result.vec_id], abs=1e-14
    )
    is_hit = result.score >= np.sort(exact_scores, axis=1)[result.query_id, -5] - 1e-14
    assert is_hit.groupby(result.query_id // 1000).mean().min() >= 0.95

    nodes = []
    for block in deserialize_messages(graph.blocks.toArrow()):
        for vector, neighbours in zip(
            block["vectors"], np.split(block["links"], block["offsets"][1:-1])
        ):
            nodes.append((vector, set(neighbours)))
    node_similarities = cosine_similarity_matrix(
        *[np.array([vector for vector, _ in nodes])] * 2
    ) - 3 * np.eye(3000)
    assert (
        np.mean(
            [
                nearest in neighbours
                for nearest, (_, neighbours) in zip(
                    node_similarities.argmax(axis=1), nodes
                )
            ]
        )
        >= 0.95
    )


def test_detects_low_recall_and_widens_beam(spark, caplog):
    vectors = np.random.default_rng(1).standard_normal((600, 32)).astype(np.float32)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    graph = build_graph(df, degree=8, max_rounds=1)
    queries = df.where("vec_id % 10 = 0")
    fifth_best_scores = np.sort(cosine_similarity_matrix(vectors, vectors), axis=1)[
        :, -6
    ]

    def measure_recall(**kwargs) -> float:
        result = to_pandas_df(search_graph(graph, queries, beam=16, **kwargs))
        return (result.score >= fifth_best_scores[result.query_id] - 1e-14).mean()

    with caplog.at_level(logging.INFO, "routebook.llm"), pytest.warns(
        UserWarning, match="recall is only"
    ):
        narrow_beam_recall = measure_recall(max_beam=16)
    assert narrow_beam_recall < 0.9
    assert caplog.messages == [f"recall {narrow_beam_recall:.3f} with a beam of 16"]
    assert measure_recall(probes=30) >= 0.9


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [0.0, 1.0]),
        (10, [0.0, 1.0]),
        (11, [-1.0]),
        (25, [4.0]),
    ]
    rows += [(vec_id, [1.0, 0.0]) for vec_id in range(20, 60, 10)]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        {"number": F.lit("mine"), "score": F.lit(0)}
    )
    graph = build_graph(df)
    assert_same_rows(
        search_graph(
            graph, df.where("vec_id IS NULL OR vec_id <= 20 AND vec_id != 11"), k=2
        ),
        [(10, 1, 11, 0.0), (10, 2, 20, 0.0), (20, 1, 25, 1.0), (20, 2, 30, 1.0)],
    )
    assert_same_rows(
        search_graph(graph, df.where("vec_id IN (20, 30, 50)"), k=3).drop(
            "rank", "score"
        ),
        [
            (20, 25),
            (20, 30),
            (20, 40),
            (30, 20),
            (30, 25),
            (30, 40),
            (50, 20),
            (50, 25),
            (50, 30),
        ],
    )
    all_neighbours = search_graph(graph, df.where("vec_id = 11"), k=9).orderBy("rank")
    assert [row.vec_id for row in all_neighbours.collect()] == [10, 20, 25, 30, 40, 50]


def test_single_vector_and_empty_index_return_no_neighbours(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0])], VECTORS_SCHEMA)
    assert search_graph(build_graph(df), df).isEmpty()
    assert search_graph(build_graph(df.limit(0)), df).isEmpty()


def test_batching_preserves_results_and_cleans_up_checkpoints(spark):
    vectors = np.random.default_rng(2).standard_normal((120, 4)).astype(np.float32)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def build_and_search(**kwargs) -> tuple[list, list]:
        existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
        graph = build_graph(df, degree=8, max_rounds=2, block_size=40, **kwargs)
        result = sorted(
            search_graph(graph, df.where("vec_id % 40 = 0"), beam=64).collect()
        )
        assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) <= 10
        blocks = deserialize_messages(graph.blocks.toArrow())
        return [
            set(neighbours)
            for block in blocks
            for neighbours in np.split(block["links"], block["offsets"][1:-1])
        ], result

    assert build_and_search(wave_bytes=20_000) == build_and_search()


def test_query_vector_is_sent_to_each_block_once_per_hop():
    search = BeamSearch(BlockLayout(100, 10, 50), BlockLayout(1, 1, 20))
    query_indices = np.arange(1)
    beams = {
        "numbers": query_indices,
        "vectors": np.ones((1, 4), np.float32),
    } | sample_random_edges(query_indices, query_indices, 20, 100)
    full_adjacency = {
        "links": np.tile(np.arange(100), 10),
        "offsets": 100 * np.arange(11),
    }
    responses = [
        response
        for block_id, request in search.ask(beams)
        for _, response in search.follow(
            full_adjacency | {"numbers": 10 * block_id + np.arange(10)}, [request]
        )
    ]
    assert not any("vectors" in response for response in responses)
    visits = [
        (block_id, len(message["vectors"]), len(message["other"]))
        for block_id, message in search.visit(beams, responses)
    ]
    assert visits == [(block_id, 1, 10) for block_id in range(10)]
