"""Approximate nearest neighbour search by cosine similarity, using an NN-descent graph and greedy beam search."""

from __future__ import annotations

import logging
import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.llm.blocks import (
    BLOCK_SCHEMA,
    JoinStep,
    serialize_messages,
    gather_blocks,
    join_blocks,
    map_blocks,
    deserialize_messages,
)
from routebook.llm.frames import LoopCheckpointer, stored
from routebook.llm.graph_steps import (
    NNDescent,
    BeamSearch,
    BlockLayout,
    select_nearest_edges,
    sample_random_edges,
)
from routebook.llm.recall import RecallEstimator
from routebook.llm.vectors import cosine, normalize_vectors, select_valid_vectors
from routebook.operators.ranking import compute_global_running_totals, top_per_group
from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

_BLOCK_VALUES = 2**18
_MAX_BLOCK_SIZE = 4096
_ENTRY_POINTS = 8
_RESCORED_PER_RESULT = 4
_WAVE_BYTES = 2**31
_MAX_WAVES = 64
# Bytes shuffled per traversed edge, excluding vectors: the edge itself plus the candidates it generates.
_DESCENT_EDGE_BYTES, _SEARCH_EDGE_BYTES = 64, 16


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest neighbour index materialised in shared storage. Duplicate vectors share one node.

    Attributes:
        members: Every indexed ``vec_id``, with its vector's ``digest``.
        nodes: Each node's ``number``, ``digest`` and original ``embedding``.
        blocks: The nodes' unit vectors and edges, one row per block.
        wave_bytes: Approximate number of bytes a search shuffles per wave.
    """

    members: DataFrame
    nodes: DataFrame
    blocks: DataFrame
    side: BlockLayout
    dimensions: int
    wave_bytes: int = _WAVE_BYTES


def build_graph(
    vectors: DataFrame,
    *,
    degree: int = 32,
    convergence_threshold: float = 0.1,
    max_rounds: int = 20,
    block_size: int | None = None,
    wave_bytes: int = _WAVE_BYTES,
) -> NeighbourGraph:
    """Index every valid ``embedding`` by its ``vec_id``. Other columns are ignored.

    Each node starts with ``degree`` random neighbours. Every round uses a few joins to gather each node's
    neighbours, compare them pairwise and keep the closer edges. NN-descent stops once the fraction of edges
    replaced in a round is at most ``convergence_threshold``. A task holds one block of ``block_size`` nodes
    (1 MB of vectors by default) and about twice ``degree`` neighbours per node.

    A round sends each vector to up to twice ``degree`` blocks, so blocks are processed in sequential waves.
    Each wave shuffles about ``wave_bytes``, or 1/64 of the round if that is larger, and its shuffle files are
    released before the next wave starts.

    Vectors that are null, zero or contain non-finite values are skipped, as are rows with a null id. Shorter
    vectors are zero-padded. Rows with the same id are deduplicated to their minimum valid vector.
    """
    member_checkpointer = LoopCheckpointer()
    checkpointer = LoopCheckpointer()
    candidate_checkpointer = LoopCheckpointer()
    members = member_checkpointer.store(select_valid_vectors(vectors))
    nodes, num_nodes = _assign_row_numbers(
        checkpointer.store(_deduplicate_vectors(members))
    )
    members = member_checkpointer.store(members.drop("embedding"))
    dimensions = nodes.agg(F.max(F.size("embedding"))).first()[0] or 1
    layout = BlockLayout(
        num_nodes,
        block_size or min(max(_BLOCK_VALUES // dimensions, 1), _MAX_BLOCK_SIZE),
        degree,
    )

    descent = NNDescent(layout)
    blocks = _initialize_blocks(
        nodes.withColumn("known", F.col("number") + 1),
        layout,
        dimensions,
        degree,
        num_nodes,
    )
    blocks = checkpointer.store(blocks)
    shuffle_bytes = num_nodes * (
        min(2 * degree, layout.blocks) * 4 * dimensions
        + 2 * degree * _DESCENT_EDGE_BYTES
    )
    for _ in range(max_rounds):
        blocks = checkpointer.store(
            _join_blocks_compact(
                blocks, map_blocks(blocks, descent.reverse), descent.arrange, layout
            )
        )
        candidates = _propose_edges(
            blocks,
            descent,
            _count_waves(shuffle_bytes, wave_bytes, layout),
            candidate_checkpointer,
        )
        blocks = checkpointer.store(
            _join_blocks_compact(blocks, candidates, descent.improve, layout)
        )
        candidate_checkpointer.clear()
        if _count_updates(blocks) <= convergence_threshold * num_nodes * min(
            degree, num_nodes - 1
        ):
            break
    blocks = checkpointer.store(
        _join_blocks_compact(
            blocks, map_blocks(blocks, descent.reverse), descent.finish, layout
        )
    )
    return NeighbourGraph(members, nodes, blocks, layout, dimensions, wave_bytes)


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    *,
    k: int = 5,
    beam: int = 128,
    min_recall: float = 0.95,
    probes: int = 256,
    max_beam: int = 2048,
) -> DataFrame:
    """Find the ``k`` nearest indexed vectors for each query, excluding the query's own ``vec_id``.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the double-precision cosine similarity of the
    original vectors. Ties are broken by the smaller ``vec_id``. Queries are validated as in ``build_graph``.
    An invalid query or an empty index produces no rows.

    Each search starts from a few random nodes, and from the query's own vector if it is indexed. It keeps the
    ``beam`` nearest nodes seen so far and expands all their edges until no closer node is found. The top
    candidates are then rescored exactly. Identical queries are deduplicated to avoid skew across blocks.

    Larger and less clustered datasets need wider beams, so recall is measured against brute force on up to
    ``probes`` queries and logged. While it is below ``min_recall``, all searches resume with twice the beam
    width. A warning is issued if recall is still too low at ``max_beam``. Brute force is used only to measure
    recall and never contributes results.
    """
    if not graph.side.size:
        queries = queries.limit(0)
    entry_points = graph.nodes.select("digest", F.col("number").alias("known"))
    valid_queries = stored(select_valid_vectors(queries))
    unique_queries, num_queries = _assign_row_numbers(
        stored(_deduplicate_vectors(valid_queries).join(entry_points, "digest", "left"))
    )
    query_layout = BlockLayout(
        num_queries, max(graph.side.block_size // 32, 1), max(beam, k + 1)
    )

    recall_estimator = RecallEstimator(
        graph.blocks, unique_queries, num_queries, graph.dimensions, k, probes
    )
    beams = _initialize_blocks(
        unique_queries.fillna({"known": 0}),
        query_layout,
        graph.dimensions,
        _ENTRY_POINTS,
        graph.side.size,
    )
    checkpointer = LoopCheckpointer()
    beams = checkpointer.store(beams)
    extract_candidates = partial(
        _extract_top_candidates, size=_RESCORED_PER_RESULT * (k + 1)
    )
    while True:
        beams = _search_until_converged(graph, beams, query_layout, checkpointer)
        candidates = beams.mapInArrow(
            extract_candidates, "query long, number long, distance float"
        )
        recall = recall_estimator.recall(candidates)
        logging.getLogger(__name__).info(
            "recall %.3f with a beam of %d", recall, query_layout.degree
        )
        if recall >= min_recall or query_layout.degree >= max_beam:
            break
        query_layout = replace(
            query_layout, degree=min(2 * query_layout.degree, max_beam)
        )
        beams = checkpointer.store(
            map_blocks(beams, BeamSearch(graph.side, query_layout).reopen)
        )
    if recall < min_recall:
        warnings.warn(
            f"the recall is only {recall:.3f}; raise max_beam or the graph's degree",
            stacklevel=2,
        )

    query_vectors = unique_queries.select("number", "digest", "embedding").toDF(
        "query", "query_digest", "query_embedding"
    )
    scored = (
        candidates.join(query_vectors, "query")
        .join(graph.nodes, "number")
        .withColumn("score", cosine("query_embedding", "embedding"))
        .join(
            top_per_group(graph.members, ["digest"], ["vec_id"], k + 1, "copy"),
            "digest",
        )
    )
    nearest_first = [F.desc("score"), "vec_id"]
    top_matches = top_per_group(
        scored.select("query_digest", "vec_id", "score"),
        ["query_digest"],
        nearest_first,
        k + 1,
        "at",
    )
    results = valid_queries.selectExpr(
        "vec_id AS query_id", "digest AS query_digest"
    ).join(stored(top_matches), "query_digest")
    ranked = top_per_group(
        results.where("vec_id != query_id"), ["query_id"], nearest_first, k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _propose_edges(
    blocks: DataFrame, descent: NNDescent, waves: int, checkpointer: LoopCheckpointer
) -> DataFrame:
    """Generate candidate edges for one NN-descent round, keeping only each node's best between waves."""
    candidates = None
    for wave in range(waves):
        wave_candidates = gather_blocks(
            map_blocks(blocks, partial(descent.introduce, wave=wave, waves=waves)),
            descent.compare,
        )
        if candidates is not None:
            wave_candidates = wave_candidates.union(
                checkpointer.store(gather_blocks(candidates, descent.shortlist))
            )
        candidates = wave_candidates.coalesce(4 * descent.nodes.blocks)
    return candidates


def _search_until_converged(
    graph: NeighbourGraph,
    beams: DataFrame,
    query_layout: BlockLayout,
    checkpointer: LoopCheckpointer,
) -> DataFrame:
    """Expand the beams until no edge leads to a closer node. Large hops process the queries in waves."""
    search = BeamSearch(graph.side, query_layout)
    while num_edges := _count_updates(beams) * 2 * graph.side.degree:
        shuffle_bytes = (
            min(num_edges, query_layout.size * graph.side.blocks) * 4 * graph.dimensions
            + num_edges * _SEARCH_EDGE_BYTES
        )
        waves = _count_waves(shuffle_bytes, graph.wave_bytes, query_layout)
        for wave in range(waves):
            active_beams = beams.where(
                (F.col("news") > 0) & (F.col("block") % waves == wave)
            )
            neighbours = _join_blocks_compact(
                graph.blocks,
                map_blocks(active_beams, search.ask),
                search.follow,
                graph.side,
            )
            scored = _join_blocks_compact(
                graph.blocks,
                _join_blocks_compact(
                    active_beams, neighbours, search.visit, query_layout
                ),
                search.score,
                graph.side,
            )
            beams = checkpointer.store(
                _join_blocks_compact(
                    beams,
                    scored,
                    partial(search.advance, wave=wave, waves=waves),
                    query_layout,
                )
            )
    return beams


def _count_waves(shuffle_bytes: int, wave_bytes: int, layout: BlockLayout) -> int:
    return max(min(-(-shuffle_bytes // wave_bytes), layout.blocks, _MAX_WAVES), 1)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select("digest", "embedding").dropDuplicates(["digest"])


def _assign_row_numbers(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a zero-based ``number`` in digest order, and return the materialised rows and their count."""
    numbered, totals = compute_global_running_totals(df, ["digest"], number=F.lit(1))
    return stored(numbered.withColumn("number", F.col("number") - 1)), totals["number"]


def _initialize_blocks(
    numbered: DataFrame,
    layout: BlockLayout,
    dimensions: int,
    num_edges: int,
    num_nodes: int,
) -> DataFrame:
    """Group vectors into blocks, giving each vector ``num_edges`` edges to its ``known`` node and random nodes."""

    def build_block(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        block_id = key[0].as_py()
        numbers = rows["number"].to_numpy()
        vectors = normalize_vectors(rows["embedding"].combine_chunks(), dimensions)
        arrays = {"numbers": numbers, "vectors": vectors.astype(np.float32)}
        return serialize_messages(
            block_id,
            [
                (
                    block_id,
                    arrays
                    | sample_random_edges(
                        numbers, rows["known"].to_numpy(), num_edges, num_nodes
                    ),
                )
            ],
        )

    with_block_ids = numbered.withColumn(
        "block", F.floor(F.col("number") / layout.block_size)
    )
    return (
        with_block_ids.groupBy("block")
        .applyInArrow(build_block, BLOCK_SCHEMA)
        .coalesce(4 * layout.blocks)
    )


def _join_blocks_compact(
    blocks: DataFrame, messages: DataFrame, step: JoinStep, layout: BlockLayout
) -> DataFrame:
    """Run ``join_blocks`` and coalesce to avoid scheduling many empty partitions when there are few blocks."""
    return join_blocks(blocks, messages, step).coalesce(4 * layout.blocks)


def _count_updates(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("news")).first()[0] or 0


def _extract_top_candidates(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for beams in (beams for batch in batches for beams in deserialize_messages(batch)):
        nearest = select_nearest_edges(
            {name: beams[name] for name in ("node", "other", "distance")}, size
        )
        yield pa.record_batch(
            {
                "query": nearest["node"],
                "number": nearest["other"],
                "distance": nearest["distance"],
            }
        )
