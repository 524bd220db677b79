"""Group duplicates into connected components, each labelled with its smallest id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.llm.frames import stored, with_group_summary
from routebook.operators.components import connected_components
from routebook.shipping import register_module_by_value

register_module_by_value(__name__)


def compute_components(
    edges_df: DataFrame, id_col: str, links_per_task: int = 2**20
) -> DataFrame:
    """Return a checkpointed DataFrame with one row per node: its id in ``id_col`` and its ``component_id``.

    ``edges_df`` has two non-null integer columns. The edges are counted first: graphs of up to ``links_per_task``
    edges (16 MB by default) are processed in a single task, and larger ones by iterative contraction.
    """
    edges_df = stored(edges_df.toDF("one", "other"))
    if edges_df.count() <= links_per_task:
        return stored(
            edges_df.coalesce(1).mapInArrow(_label, f"{id_col} long, component_id long")
        )
    roots_df = stored(connected_components(edges_df))
    labelled_df = with_group_summary(
        roots_df, "root", "node", F.lit(True), component_id=F.min("node")
    )
    return stored(labelled_df.select(F.col("node").alias(id_col), "component_id"))


def with_components(df: DataFrame, components_df: DataFrame, id_col: str) -> DataFrame:
    """Add ``component_id`` and a ``kept`` flag, true if the row's id is null or the smallest in its component."""
    joined_df = df.join(components_df, id_col, "left").withColumn(
        "component_id", F.coalesce("component_id", id_col)
    )
    return joined_df.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def find_component_roots(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest node in the connected component of each node ``0 .. size - 1``."""
    labels = np.arange(size)
    while (unmerged := labels[src] != labels[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["one"], batch["other"]]) for batch in batches]
    if endpoints:
        ids, nodes = np.unique(np.hstack(endpoints), return_inverse=True)
        labels = find_component_roots(*nodes.reshape(2, -1), len(ids))
        yield pa.record_batch({"id": ids, "component_id": ids[labels]})
