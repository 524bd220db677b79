"""Estimate graph search recall against brute force on a bounded sample of queries."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.llm.blocks import Arrays, deserialize_messages
from routebook.llm.vectors import normalize_vectors
from routebook.operators.ranking import top_per_group
from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

# The search uses single precision. These tolerances keep rounding and tie-breaking from counting as misses.
_RELATIVE_SLACK, _ABSOLUTE_SLACK = 1e-5, 1e-13


class RecallEstimator:
    """Estimate recall from the exact ``k`` nearest distances for at most ``probes`` of ``count`` numbered queries.

    Probe queries are sampled at a fixed stride and sent to every graph block, and ``k`` distances per probe are
    collected to the driver. A query's own node (``known``) does not count as a neighbour.
    """

    def __init__(
        self,
        blocks: DataFrame,
        queries: DataFrame,
        count: int,
        dimensions: int,
        k: int,
        probes: int,
    ) -> None:
        self._k = k
        self._stride = max(-(-count // probes), 1)
        sampled_queries = (
            queries.where(F.col("number") % self._stride == 0)
            .select("number", "known", "embedding")
            .toArrow()
        )
        probe_arrays = {
            "numbers": sampled_queries["number"].to_numpy(),
            "known": sampled_queries["known"].fill_null(-1).to_numpy(),
            "vectors": normalize_vectors(
                sampled_queries["embedding"].combine_chunks(), dimensions
            ).astype(np.float32),
        }
        self._own = dict(zip(probe_arrays["numbers"], probe_arrays["known"]))
        distances = blocks.mapInArrow(
            partial(_compute_top_k_distances, probed=probe_arrays, k=k),
            "query long, distance double",
        )
        self._exact = (
            top_per_group(distances, ["query"], ["distance"], k, "rank")
            .toArrow()
            .to_pandas()
        )

    def recall(self, candidates: DataFrame) -> float:
        """Return recall@k for the probes, given a few ``candidates`` per query, or 1 if they have no true neighbours."""
        if self._exact.empty:
            return 1.0
        probe_results = (
            candidates.where(F.col("query") % self._stride == 0).toArrow().to_pandas()
        )
        neighbours = probe_results[
            probe_results["number"] != probe_results["query"].map(self._own)
        ]
        top_k = neighbours.sort_values("distance").groupby("query").head(self._k)
        radius = top_k["query"].map(self._exact.groupby("query")["distance"].max())
        return (
            top_k["distance"] <= radius * (1 + _RELATIVE_SLACK) + _ABSOLUTE_SLACK
        ).sum() / len(self._exact)


def _compute_top_k_distances(
    batches: Iterator[pa.RecordBatch], probed: Arrays, k: int
) -> Iterator[pa.RecordBatch]:
    probe_vectors = probed["vectors"].astype(np.float64)
    for block in (block for batch in batches for block in deserialize_messages(batch)):
        node_vectors = block["vectors"].astype(np.float64)
        distances = (
            np.add.outer((probe_vectors**2).sum(axis=1), (node_vectors**2).sum(axis=1))
            - 2 * probe_vectors @ node_vectors.T
        )
        distances[probed["known"][:, None] == block["numbers"]] = np.inf
        top_k = np.partition(distances, min(k, len(node_vectors)) - 1, axis=1)[:, :k]
        rows = pa.record_batch(
            {
                "query": np.repeat(probed["numbers"], top_k.shape[1]),
                "distance": top_k.ravel(),
            }
        )
        yield rows.filter(np.isfinite(top_k.ravel()))
