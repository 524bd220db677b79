"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.operators.keyed import lookup
from routebook.shipping import register_module_by_value
from routebook.workspace import materialize

register_module_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node``, with the ``root`` that identifies its component.

    ``edges`` must have two non-null columns of the same type. Which node is the root is unspecified.

    Each partition runs union-find on its own edges. A node with different roots in different partitions
    adds edges between those roots, and the much smaller graph of roots is solved the same way. Roots
    are picked by a hash that changes at each level, so even a single long chain shrinks by a constant
    factor per iteration. No task needs all the edges of a node, regardless of its degree.
    """
    root_mappings = []
    edges = edges.toDF("node", "root")
    while True:
        union_find = partial(_union_find_partition, level=len(root_mappings))
        local_roots = materialize(edges.distinct().mapInArrow(union_find, edges.schema))
        node_roots = local_roots.groupBy("node").agg(
            F.min("root").alias("chosen"), F.max("root").alias("other")
        )
        root_mappings.append(node_roots.select("node", F.col("chosen").alias("root")))
        conflicts = node_roots.where(F.col("chosen") != F.col("other"))
        if conflicts.isEmpty():
            break
        roots_to_merge = local_roots.join(conflicts, "node").where(
            F.col("root") != F.col("chosen")
        )
        edges = roots_to_merge.select(
            F.col("root").alias("node"), F.col("chosen").alias("root")
        )

    components = root_mappings.pop()
    for mapping in reversed(root_mappings):
        merged = lookup(mapping, components.toDF("root", "merged_root"), ["root"])
        components = merged.select(
            "node", F.coalesce("merged_root", "root").alias("root")
        )
    return components


def _union_find_partition(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges and yield the local root of each node."""
    parent: dict = {}

    def find_root(node):
        parent.setdefault(node, node)
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    def hash_priority(node) -> bytes:
        return hashlib.blake2b(f"{level}:{node}".encode(), digest_size=16).digest()

    schema = None
    for batch in batches:
        schema = batch.schema
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            new_root, old_root = sorted(map(find_root, edge), key=hash_priority)
            parent[old_root] = new_root
    if parent:
        nodes = list(parent)
        yield pa.record_batch(
            [nodes, [find_root(node) for node in nodes]], schema=schema
        )
