"""Near-duplicate document detection using one-permutation MinHash with optimal densification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routebook.llm.arrays import (
    RaggedArray,
    mix64,
    ragged_ranges,
    find_runs,
    slice_batches,
)
from routebook.llm.classes import (
    compute_components,
    find_component_roots,
    with_components,
)
from routebook.llm.frames import (
    id_column,
    with_join_hint,
    stored,
    text_column,
    with_group_summary,
)
from routebook.llm.words import RollingHash, Words
from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

_SLICE_BYTES = 2**19
# Target number of shingles per block. Each set counts as at least 512, which also bounds the documents per block.
_BLOCK_SHINGLES, _LEAST_LOAD = 2**19, 512
_SHINGLES_PER_CHUNK = 2**12


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 75,
    bands: int = 32,
    band_size: int = 4,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    ``docs`` must have ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    Only ASCII letters are lower-cased. A text with fewer than ``shingle_words`` words is one shingle. Null
    texts and texts without words have no shingles and no edges. Rows that share an id are treated as one
    document, which can match on any of its texts. Rows with a null id have no edges and a null component,
    and are kept. Long texts are not truncated, and empty input yields empty output.

    Identical sets are linked up front and deduplicated. The distinct sets are bucketed by LSH banding;
    the defaults miss about five in a million pairs at 75% similarity, and fewer above. Bucket members are
    first compared only with the bucket's hub (its smallest id), using their full sets of 64-bit shingle
    hashes, so the cost is linear in the size of a duplicate group.

    Bucket sizes are not capped, and the star topology loses no matches. If a bucket still spans several
    components, an exact overlap bound prunes members that cannot match, and the rest are compared in blocks.
    """
    texts = docs.select(id_column(), text_column())
    sketch_fn = partial(
        _compute_sketches, shingle_words=shingle_words, bands=bands, band_size=band_size
    )
    sketches = stored(
        texts.mapInArrow(
            sketch_fn,
            "doc_id long, n_shingles long, digest binary, buckets array<long>",
        )
    )
    valid_sketches = sketches.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )

    members = stored(_get_bucket_members(valid_sketches))
    shingle_fn = partial(_shingle_batches, shingle_words=shingle_words)
    sets = stored(
        _filter_to_members(texts, members).mapInArrow(
            shingle_fn, "doc_id long, set array<long>"
        )
    )

    star_edges = _verify_edges(
        _build_star_edges(members, min_percent), sets, min_percent
    )
    components = compute_components(
        _link_identical_sets(valid_sketches).union(star_edges), "doc_id"
    )

    non_hubs = with_components(
        members.where(F.col("doc_id") != F.col("hub_id")), components, "doc_id"
    )
    unresolved = _find_unresolved_members(
        non_hubs.selectExpr(
            "bucket", "doc_id", "component_id", "size", "size AS shared"
        ),
        min_percent,
    )
    if not unresolved.isEmpty():
        sets = stored(_filter_to_members(sets, unresolved))
        unresolved = _find_unresolved_members(
            _count_shared_shingles(unresolved, sets), min_percent
        )
    if not unresolved.isEmpty():
        components = compute_components(
            components.union(_find_remaining_links(unresolved, sets, min_percent)),
            "doc_id",
        )
    return with_components(
        sketches.select("doc_id", "n_shingles"), components, "doc_id"
    )


def deduplicate_by_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the input rows marked ``kept`` by ``cluster_near_duplicates``, deduplicated on id and text."""
    id_counts = (
        clusters.where(F.col("doc_id").isNotNull()).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = stored(id_counts.where(~F.col("kept") | (F.col("count") > 1)))
    join_condition = docs["doc_id"] == duplicate_ids["doc_id"]
    unique_docs = docs.join(
        with_join_hint(duplicate_ids, 16), join_condition, "left_anti"
    )
    if duplicate_ids.where("kept").isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(
            duplicate_ids.where("kept"), join_condition, "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    ids = sketches.select("digest", "doc_id")
    has_duplicates = F.col("original") < F.col("last")
    duplicates = with_group_summary(
        ids,
        "digest",
        "doc_id",
        has_duplicates,
        original=F.min("doc_id"),
        last=F.max("doc_id"),
    )
    return duplicates.where(F.col("doc_id") != F.col("original")).select(
        "doc_id", "original"
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the distinct sets in each LSH bucket that has at least two, with the smallest id as the bucket's hub."""
    distinct_sets = sketches.groupBy("digest", "n_shingles", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    bucketed = distinct_sets.select(
        F.explode("buckets").alias("bucket"),
        "doc_id",
        F.col("n_shingles").alias("size"),
    )
    bucket_aggs = {
        "hub_id": F.min("doc_id"),
        "hub_size": F.min_by("size", "doc_id"),
        "members": F.count("*"),
    }
    return with_group_summary(
        bucketed, "bucket", "doc_id", F.col("members") > 1, **bucket_aggs
    ).drop("members")


def _filter_to_members(df: DataFrame, members: DataFrame) -> DataFrame:
    return df.join(
        with_join_hint(stored(members.select("doc_id").distinct()), 16),
        "doc_id",
        "left_semi",
    )


def _build_star_edges(members: DataFrame, min_percent: int) -> DataFrame:
    """Return candidate (member, hub) pairs whose set sizes are close enough to reach the threshold."""
    is_similar_size = 100 * F.least("size", "hub_size") >= min_percent * F.greatest(
        "size", "hub_size"
    )
    return (
        members.where(is_similar_size & (F.col("doc_id") != F.col("hub_id")))
        .select("doc_id", "hub_id")
        .distinct()
    )


def _verify_edges(edges: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Keep the edges whose exact Jaccard similarity meets the threshold.

    Hub sets are joined last, so shuffle sizes include the member sets and Spark can detect and split a skewed hub.
    """
    with_member = edges.join(sets.hint("shuffle_hash"), "doc_id")
    set_pairs = with_member.join(
        sets.toDF("hub_id", "hub_set").hint("shuffle_hash"), "hub_id"
    )
    overlap = F.size(F.array_intersect("set", "hub_set")).cast("long")
    total_size = F.size("set").cast("long") + F.size("hub_set")
    return set_pairs.where(
        (100 + min_percent) * overlap >= min_percent * total_size
    ).select("doc_id", "hub_id")


def _find_unresolved_members(members: DataFrame, min_percent: int) -> DataFrame:
    """Return the members that could still match another component in their bucket, with the bucket's ``load``.

    ``shared`` is an upper bound on a member's overlap with any other component. A match requires it to reach
    ``min_percent`` of the member's set size plus the smallest unshared shingle count in the bucket.
    """
    candidates = with_group_summary(
        stored(members),
        "bucket",
        "doc_id",
        F.col("lowest") < F.col("highest"),
        lowest=F.min("component_id"),
        highest=F.max("component_id"),
        least_unshared=F.min(F.col("size") - F.col("shared")),
        load=_bucket_load(),
    )
    can_match = 100 * F.col("shared") >= min_percent * (
        F.col("size") + F.col("least_unshared")
    )
    return stored(candidates.where(can_match).select(*members.columns, "load"))


def _count_shared_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Tighten each member's ``shared`` bound to the number of its shingles that also occur in another component.

    This lets documents that only share a passage be pruned without pairwise comparison.
    """
    labelled_sets = sets.join(
        members.select("doc_id", "component_id").distinct(), "doc_id"
    )
    shingles = labelled_sets.select(
        "doc_id", "component_id", F.explode("set").alias("shingle")
    )
    bounds = {"lowest": F.min("component_id"), "highest": F.max("component_id")}
    shared = with_group_summary(
        shingles, "shingle", "doc_id", F.col("lowest") < F.col("highest"), **bounds
    )
    with_counts = members.join(shared.groupBy("doc_id").count(), "doc_id")
    return with_counts.withColumn("shared", F.least("size", "count")).drop(
        "count", "load"
    )


def _find_remaining_links(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return edges connecting all components that have a matching pair in some bucket, without shuffling pairs.

    Each document is on the build side of one block of its largest bucket. It probes every block whose build
    side has a document with a shared bucket and a lower component id. A large component usually has the
    lowest id, so only its not-yet-merged documents are replicated as probes.
    """
    largest_bucket = F.max(F.struct("load", "bucket"))
    block_id = F.xxhash64(largest_bucket["bucket"], _share(largest_bucket["load"]))
    assignments = stored(
        members.groupBy("doc_id", "component_id").agg(block_id.alias("block"))
    )
    with_block = members.join(assignments.select("doc_id", "block"), "doc_id")
    min_components = with_block.groupBy("bucket", "block").agg(
        F.min("component_id").alias("earliest")
    )
    candidates = members.join(min_components, "bucket").where(
        F.col("component_id") > F.col("earliest")
    )
    probes = stored(
        candidates.select("block", "doc_id", "component_id", "size").distinct()
    )
    probes = stored(
        with_group_summary(probes, "block", "doc_id", F.lit(True), load=_bucket_load())
    )

    probe_side = probes.select(
        "block", _share(F.col("load")).alias("party"), "doc_id", "component_id"
    )
    build_side = assignments.join(
        probe_side.select("block", "party").distinct(), "block"
    )
    combined = probe_side.withColumn("visits", F.lit(True)).unionByName(
        build_side.withColumn("visits", F.lit(False))
    )
    grouped = combined.join(sets, "doc_id").groupBy("block", "party")
    return grouped.applyInArrow(
        lambda group: _link_block_candidates(group, min_percent), "one long, other long"
    )


def _bucket_load() -> Column:
    return F.sum(F.greatest("size", F.lit(_LEAST_LOAD)))


def _share(load: Column) -> Column:
    """Return a per-document salt that splits a group with the given load into block-sized partitions."""
    return F.pmod(F.xxhash64("doc_id"), F.ceil(load / _BLOCK_SHINGLES))


def _link_block_candidates(group: pa.Table, min_percent: int) -> pa.Table:
    """Compare a group's build and probe sets, and link each component to the smallest one it is connected to."""
    component_ids, inverse = np.unique(
        group["component_id"].to_numpy(), return_inverse=True
    )
    is_probe = group["visits"].to_numpy()
    build_sets, probe_sets = (
        RaggedArray.of_lists(group["set"].filter(mask).combine_chunks())
        for mask in (~is_probe, is_probe)
    )
    total_sizes = np.add.outer(build_sets.lengths, probe_sets.lengths)
    build_idx, probe_idx = np.nonzero(
        (100 + min_percent) * _compute_intersection_sizes(build_sets, probe_sets)
        >= min_percent * total_sizes
    )
    roots = component_ids[
        find_component_roots(
            inverse[~is_probe][build_idx],
            inverse[is_probe][probe_idx],
            len(component_ids),
        )
    ]
    return pa.table({"one": component_ids, "other": roots}).filter(
        component_ids != roots
    )


def _compute_intersection_sizes(
    left_sets: RaggedArray, right_sets: RaggedArray
) -> np.ndarray:
    """Compute pairwise intersection sizes between two lists of sets by multiplying their incidence matrices."""
    common = (
        pa.array(left_sets.values)
        .filter(pc.is_in(left_sets.values, pa.array(right_sets.values)))
        .unique()
    )
    coords = [
        (sets.owners, pc.index_in(sets.values, common).fill_null(-1).to_numpy())
        for sets in (left_sets, right_sets)
    ]
    counts = np.zeros((len(left_sets), len(right_sets)))
    for start in range(0, len(common), _SHINGLES_PER_CHUNK):
        width = min(_SHINGLES_PER_CHUNK, len(common) - start)
        left, right = matrices = [
            np.zeros((height, width), np.float32) for height in counts.shape
        ]
        for matrix, (row, column) in zip(matrices, coords):
            in_chunk = (start <= column) & (column < start + width)
            matrix[row[in_chunk], column[in_chunk] - start] = 1
        counts += left @ right.T
    return counts


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, bands: int, band_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        sets = compute_shingle_sets(batch["text"], shingle_words)
        bin_hashes = mix64(
            compute_signatures(sets, bands * band_size)
            + np.arange(bands * band_size, dtype=np.uint64)
        )
        buckets = RaggedArray.of_lengths(
            bin_hashes.reshape(-1, band_size).sum(axis=1), np.full(len(sets), bands)
        )
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        yield pa.record_batch(
            [batch["doc_id"], sets.lengths, digests, buckets.lists(np.int64)],
            ["doc_id", "n_shingles", "digest", "buckets"],
        )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        sets = compute_shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch({"doc_id": batch["doc_id"], "set": sets.lists(np.int64)})


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = Words(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, shingle_words)
    starts = ragged_ranges(words.offsets[:-1], words.counts - widths + 1)
    hashes = RollingHash(words).of(
        starts.values, starts.values + np.repeat(widths, starts.lengths)
    )
    shingles = RaggedArray(hashes, starts.offsets)
    for row in shingles:
        row.sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[shingles.offsets] = True
    return shingles.where(is_new[:-1])


def compute_signatures(sets: RaggedArray, n_bins: int) -> np.ndarray:
    """Compute a MinHash signature of ``n_bins`` values per set.

    Two signatures agree in a bin with probability equal to the Jaccard similarity of their sets.

    The hash range is split into bins, and each bin keeps its minimum hash. An empty bin probes the others in
    a bin-specific random order, shared by all sets, and copies the value of the first non-empty one
    (Shrivastava 2017, "Optimal Densification for Fast and Accurate Minwise Hashing").
    """
    cells = sets.owners * n_bins + (((sets.values >> 32) * n_bins) >> 32).view(np.int64)
    min_idx, _ = find_runs(cells)
    signatures = np.zeros((len(sets), n_bins), np.uint64)
    filled = np.zeros((len(sets), n_bins), bool)
    signatures.flat[cells[min_idx]], filled.flat[cells[min_idx]] = (
        sets.values[min_idx],
        True,
    )

    rows, empty_bins = np.nonzero(~filled & (sets.lengths > 0)[:, None])
    for probes in (
        mix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64))
        .reshape(n_bins, n_bins)
        .argsort(axis=1)
        .T
    ):
        if not len(rows):
            break
        found = filled[rows, probes[empty_bins]]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], probes[empty_bins[found]]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return signatures
