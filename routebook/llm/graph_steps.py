"""Per-block steps for each join of NN-descent and greedy graph search.

Nodes have contiguous ids and are range-partitioned into blocks. A block stores its node ids (``numbers``) and
unit ``vectors``, and its edges as parallel arrays: source ``node``, destination ``other``, squared ``distance``,
and a ``fresh`` flag that stays set until the edge is traversed. Queries use the same layout, with their beams
stored as edges.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routebook.llm.arrays import mix64, ragged_ranges, find_runs
from routebook.llm.blocks import BlockMessages, Arrays
from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

_EDGE_FIELDS = ("node", "other", "distance", "fresh")
_LOCAL_JOIN_FIELDS = ("row", "other", "distance", "fresh")
# Exceeds any squared distance between unit vectors, so unmeasured edges always rank after measured ones.
_UNMEASURED_DISTANCE = 5
_SHORTCUTS = 4
_VALUES_PER_CHUNK = 2**18


@dataclass(frozen=True)
class BlockLayout:
    """Partitioning of ``size`` vectors into blocks of ``block_size``, with up to ``degree`` neighbours per vector."""

    size: int
    block_size: int
    degree: int

    @property
    def blocks(self) -> int:
        """The number of blocks, at least one."""
        return max(-(-self.size // self.block_size), 1)

    def deal(self, targets: np.ndarray, edges: Arrays) -> BlockMessages:
        """Partition edges by the block of their target node."""
        block_ids = (targets // self.block_size).astype(np.min_scalar_type(self.blocks))
        order = np.argsort(block_ids, kind="stable")
        for start, count in zip(*find_runs(block_ids[order])):
            yield int(block_ids[order[start]]), take(
                edges, order[start : start + count]
            )

    def deal_with_vectors(self, edges: Arrays, senders: Arrays) -> BlockMessages:
        """Partition edges by the block of ``other``, attaching each referenced ``senders`` row once per block."""
        for block_id, block_edges in self.deal(edges["other"], edges):
            rows = pa.array(block_edges["row"]).dictionary_encode()
            yield block_id, block_edges | take(senders, rows.dictionary.to_numpy()) | {
                "row": rows.indices.to_numpy()
            }

    def senders(self, block: Arrays) -> Arrays:
        """Return each node's id, vector and the ``radius`` within which a candidate improves its neighbour list."""
        starts, counts = find_runs(block["node"])
        farthest = (starts + counts - 1)[counts >= self.degree]
        radius = np.full(len(block["numbers"]), _UNMEASURED_DISTANCE, np.float32)
        radius[block["node"][farthest] - block["numbers"][0]] = block["distance"][
            farthest
        ]
        return {
            "numbers": block["numbers"],
            "vectors": block["vectors"],
            "radius": radius,
        }

    def merge(self, block: Arrays, candidates: list[Arrays]) -> BlockMessages:
        """Merge candidate edges into the block, keeping the nearest per node. Only new edges are marked fresh."""
        edges = select_nearest_edges(
            concat_arrays([block, *candidates], _EDGE_FIELDS[:3]), self.degree
        )
        fresh = ~pc.is_in(_hash_edges(edges), pa.array(_hash_edges(block))).to_numpy(
            zero_copy_only=False
        )
        yield int(block["numbers"][0]) // self.block_size, block | edges | {
            "fresh": fresh
        }


@dataclass(frozen=True)
class NNDescent:
    """One round of NN-descent (Dong, Charikar and Li 2011): a node's neighbours are compared with each other."""

    nodes: BlockLayout

    def reverse(self, block: Arrays) -> BlockMessages:
        """Emit reverse edges. Each block sends only the nearest per node, to limit skew from hub nodes."""
        edges = {
            "node": block["other"],
            "other": block["node"],
            "distance": block["distance"],
            "fresh": block["fresh"],
        }
        edges = select_nearest_edges(edges, self.nodes.degree)
        return self.nodes.deal(edges["node"], edges)

    def arrange(self, block: Arrays, reversed_edges: list[Arrays]) -> BlockMessages:
        """Add this round's local join edges to the block: forward edges, reverse edges and self-loops."""
        ids = block["numbers"]
        self_loops = dict(
            zip(
                _EDGE_FIELDS,
                [ids, ids, np.zeros(len(ids), np.float32), np.ones(len(ids), bool)],
            )
        )
        edges = select_nearest_edges(
            concat_arrays([self_loops, block, *reversed_edges], _EDGE_FIELDS),
            2 * self.nodes.degree,
        )
        edges["row"] = edges.pop("node") - ids[0]
        yield int(ids[0]) // self.nodes.block_size, block | {
            f"meeting_{name}": edges[name] for name in _LOCAL_JOIN_FIELDS
        }

    def introduce(self, block: Arrays, wave: int, waves: int) -> BlockMessages:
        """Send local join edges and their source vectors to the blocks scheduled in this ``wave``."""
        edges = {name: block[f"meeting_{name}"] for name in _LOCAL_JOIN_FIELDS}
        in_wave = edges["other"] // self.nodes.block_size % waves == wave
        return self.nodes.deal_with_vectors(
            take(edges, in_wave), self.nodes.senders(block)
        )

    def compare(self, messages: list[Arrays]) -> BlockMessages:
        """Run the local join: compare each node's neighbours pairwise and emit the best few candidates for each."""
        edges, senders = _merge_messages(messages, "distance", "fresh")
        width = 2 * self.nodes.degree
        edges = select_nearest_edges(
            edges | {"node": edges["other"], "other": edges["row"]}, width
        )
        is_valid = np.arange(width) < find_runs(edges["node"])[1][:, None]
        members = np.zeros(is_valid.shape, np.int64)
        is_stale = np.zeros(is_valid.shape, bool)
        members[is_valid], is_stale[is_valid] = edges["other"], ~edges["fresh"]

        candidates = []
        chunk_size = max(
            _VALUES_PER_CHUNK // (width * max(width, senders["vectors"].shape[1])), 1
        )
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(members), chunk_size)
        ):
            distances = _pairwise_distances(
                senders["vectors"][members[chunk]], is_valid[chunk]
            )
            np.putmask(
                distances, is_stale[chunk, :, None] & is_stale[chunk, None, :], np.inf
            )
            cutoff = np.partition(distances, width // 16, axis=2)[:, :, width // 16]
            hits = np.flatnonzero(
                distances
                <= np.minimum(cutoff, senders["radius"][members[chunk]])[:, :, None]
            )
            ids = senders["numbers"][members[chunk]]
            endpoints = ids.flat[hits // width], ids[hits // width**2, hits % width]
            candidates.append(
                dict(zip(_EDGE_FIELDS, [*endpoints, np.abs(distances.flat[hits])]))
            )
        nearest = select_nearest_edges(
            concat_arrays(candidates, _EDGE_FIELDS[:3]), self.nodes.degree
        )
        return self.nodes.deal(nearest["node"], nearest)

    def shortlist(self, candidates: list[Arrays]) -> BlockMessages:
        """Reduce one block's candidate edges to the ``degree`` nearest per node."""
        nearest = select_nearest_edges(
            concat_arrays(candidates, _EDGE_FIELDS[:3]), self.nodes.degree
        )
        yield int(nearest["node"][0]) // self.nodes.block_size, nearest

    def improve(self, block: Arrays, candidates: list[Arrays]) -> BlockMessages:
        """End the round by dropping the block's local join edges and merging in the candidates."""
        return self.nodes.merge(
            {name: block[name] for name in ("numbers", "vectors", *_EDGE_FIELDS)},
            candidates,
        )

    def finish(self, block: Arrays, reversed_edges: list[Arrays]) -> BlockMessages:
        """Convert the block to CSR format for search: forward and reverse ``links``, indexed by ``offsets``."""
        edges = select_nearest_edges(
            concat_arrays([block, *reversed_edges], _EDGE_FIELDS[:3]),
            2 * self.nodes.degree,
        )
        edges = take(edges, np.argsort(edges["node"], kind="stable"))
        ids = block["numbers"]
        offsets = np.append(np.searchsorted(edges["node"], ids), len(edges["node"]))
        csr_block = {
            "numbers": ids,
            "vectors": block["vectors"],
            "links": edges["other"],
            "offsets": offsets,
        }
        yield int(ids[0]) // self.nodes.block_size, csr_block


@dataclass(frozen=True)
class BeamSearch:
    """One hop of greedy search for all queries at once, scoring the neighbours of each beam's new nodes."""

    nodes: BlockLayout
    queries: BlockLayout

    def ask(self, beams: Arrays) -> BlockMessages:
        """Request the adjacency lists of the unvisited nodes in each beam."""
        edges = take({name: beams[name] for name in _EDGE_FIELDS[:2]}, beams["fresh"])
        return self.nodes.deal(edges["other"], edges)

    def reopen(self, beams: Arrays) -> BlockMessages:
        """Mark all beam nodes as unvisited, since a wider beam would have kept more of their neighbours."""
        yield int(beams["numbers"][0]) // self.queries.block_size, beams | {
            "fresh": np.ones_like(beams["fresh"])
        }

    def follow(self, block: Arrays, requests: list[Arrays]) -> BlockMessages:
        """Send the requested adjacency lists back to the query blocks."""
        for edges in requests:
            rows = edges["other"] - block["numbers"][0]
            ranges = ragged_ranges(
                block["offsets"][rows],
                block["offsets"][rows + 1] - block["offsets"][rows],
            )
            response = {
                "node": edges["node"],
                "count": ranges.lengths,
                "links": block["links"][ranges.values],
            }
            yield int(edges["node"][0]) // self.queries.block_size, response

    def visit(self, beams: Arrays, responses: list[Arrays]) -> BlockMessages:
        """Route queries to each expanded node's neighbours and to the next few node ids.

        Adjacent ids are effectively random nodes, so they act as shortcuts between clusters. Query-node pairs
        are deduplicated, and each query vector is sent at most once per block.
        """
        adjacency = concat_arrays(responses, ("node", "count", "links"))
        fresh = beams["fresh"]
        shortcuts = (
            beams["other"][fresh, None] + np.arange(_SHORTCUTS + 1)
        ) % self.nodes.size
        query_ids = np.append(
            np.repeat(adjacency["node"], adjacency["count"]),
            np.repeat(beams["node"][fresh], _SHORTCUTS + 1),
        )
        pairs = np.sort(
            np.append(adjacency["links"], shortcuts) * self.queries.block_size
            + query_ids
            - beams["numbers"][0]
        )
        targets, rows = np.divmod(pairs[find_runs(pairs)[0]], self.queries.block_size)
        return self.nodes.deal_with_vectors(
            {"row": rows, "other": targets}, self.queries.senders(beams)
        )

    def score(self, block: Arrays, messages: list[Arrays]) -> BlockMessages:
        """Compute query-to-node distances and return the candidates close enough to enter each beam."""
        if not messages:
            return ()
        edges, senders = _merge_messages(messages)
        query_rows = edges["row"]
        node_rows = edges["other"] - block["numbers"][0]
        distance = np.empty(len(query_rows), np.float32)
        chunk_size = max(_VALUES_PER_CHUNK // block["vectors"].shape[1], 1)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(query_rows), chunk_size)
        ):
            diffs = senders["vectors"].take(query_rows[chunk], axis=0) - block[
                "vectors"
            ].take(node_rows[chunk], axis=0)
            distance[chunk] = np.einsum("ij,ij->i", diffs, diffs)
        candidates = {
            "node": senders["numbers"][query_rows],
            "other": edges["other"],
            "distance": distance,
        }
        nearest = select_nearest_edges(
            take(candidates, distance < senders["radius"][query_rows]),
            self.queries.degree,
        )
        return self.queries.deal(nearest["node"], nearest)

    def advance(
        self, beams: Arrays, candidates: list[Arrays], wave: int, waves: int
    ) -> BlockMessages:
        """Merge scored candidates into the beams. Blocks not scheduled in this ``wave`` pass through unchanged."""
        block_id = int(beams["numbers"][0]) // self.queries.block_size
        return (
            self.queries.merge(beams, candidates)
            if block_id % waves == wave
            else [(block_id, beams)]
        )


def sample_random_edges(
    source_ids: np.ndarray, seed_ids: np.ndarray, degree: int, size: int
) -> Arrays:
    """Create unmeasured edges from each source to its seed node and to random nodes out of ``size``."""
    hashes = mix64(
        (source_ids[:, None] * degree + np.arange(degree) + 1).astype(np.uint64)
    )
    targets = (hashes % size).astype(np.int64)
    targets[:, 0] = seed_ids % size
    distance = (_UNMEASURED_DISTANCE + hashes.ravel() / 2**64).astype(np.float32)
    edges = [
        np.repeat(source_ids, degree),
        targets.ravel(),
        distance,
        np.ones(len(distance), bool),
    ]
    return select_nearest_edges(dict(zip(_EDGE_FIELDS, edges)), degree)


def select_nearest_edges(edges: Arrays, k: int) -> Arrays:
    """Deduplicate edges and return the ``k`` shortest per node, grouped by node and sorted by distance."""
    groups = (
        pa.array(edges["node"]).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    order = np.argsort(groups << 32 | edges["distance"].view(np.uint32))
    hashes = _hash_edges(edges)[order]
    hash_order = np.argsort(hashes)
    order = order[
        np.sort(np.minimum.reduceat(hash_order, find_runs(hashes[hash_order])[0]))
    ]
    return take(edges, order[ragged_ranges(0, find_runs(groups[order])[1]).values < k])


def take(arrays: Arrays, rows: np.ndarray) -> Arrays:
    """Select the same rows from each of the parallel arrays."""
    return {name: values[rows] for name, values in arrays.items()}


def concat_arrays(parts: list[Arrays], names: tuple[str, ...]) -> Arrays:
    """Concatenate the named arrays across all parts."""
    return {name: np.concatenate([part[name] for part in parts]) for name in names}


def _hash_edges(edges: Arrays) -> np.ndarray:
    return mix64(edges["node"].view(np.uint64)) + edges["other"].view(np.uint64)


def _merge_messages(messages: list[Arrays], *names: str) -> tuple[Arrays, Arrays]:
    """Concatenate edges and senders from several messages, offsetting ``row`` to index the combined senders."""
    offsets = np.cumsum([0, *(len(message["numbers"]) for message in messages)])
    shifted = [
        message | {"row": message["row"] + offset}
        for message, offset in zip(messages, offsets)
    ]
    return concat_arrays(shifted, ("row", "other", *names)), concat_arrays(
        messages, ("numbers", "vectors", "radius")
    )


def _pairwise_distances(groups: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
    """Compute squared distances within each group of vectors, with infinity on the diagonal and for padding.

    The groups are centred first, so that single precision can still distinguish very close vectors.
    """
    centred = groups - groups[:, :1]
    squared_norms = np.where(
        is_valid, np.einsum("gid,gid->gi", centred, centred), np.inf
    )
    distances = centred @ (-2 * centred).transpose(0, 2, 1)
    distances += squared_norms[:, :, None]
    distances += squared_norms[:, None, :]
    np.einsum("gii->gi", distances)[:] = np.inf
    return distances
