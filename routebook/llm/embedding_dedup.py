"""Detect near-duplicate embeddings by screening binary codes and verifying candidates in double precision."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebook.llm.arrays import RaggedArray, slice_batches
from routebook.llm.binary_codes import LEFT, RIGHT, Quantizer
from routebook.llm.classes import (
    compute_components,
    find_component_roots,
    with_components,
)
from routebook.llm.frames import id_column, with_join_hint, stored, with_group_summary
from routebook.llm.vectors import (
    cosine,
    matrix_to_binary,
    normalize_vectors,
    select_valid_vectors,
)
from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

_BUCKET_KEY = ["band", "bucket"]
_TILE_KEY = [*_BUCKET_KEY, "left_block", "right_block"]
_SLICE_VALUES = 2**18
_ROUNDING_MARGIN = 1e-12


def find_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.95,
    miss_rate: float = 1e-6,
    confidence: float = 6.0,
    bucket_size: int = 256,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``min_cosine`` and group them into connected components.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Returns one row per input row:
    ``vec_id``, ``n_links`` (number of direct neighbours), ``component_id`` (the smallest id in the component)
    and ``kept``. Null vectors, zero vectors, vectors with non-finite values and rows with a null id have no
    links. Shorter vectors are zero-padded. Rows that share an id are represented by their smallest valid
    vector. Empty input returns no rows.

    Exact duplicates are collapsed into one vector with a count. LSH banding on the code bits then assigns vectors
    to buckets of about ``bucket_size``, with enough bands to limit the false negative rate at the threshold to
    ``miss_rate``. This stage shuffles only the codes. A pair is a candidate if its estimated similarity is above
    the threshold or within ``confidence`` standard errors of it. Full vectors are fetched only for candidates,
    which are verified exactly, so there are no false positives.

    Buckets larger than ``block_size`` are split into blocks, and a task compares two blocks (a tile) at a time.
    Tasks never emit the full set of pairs, only link counts and one edge per vector to preserve connectivity.
    Near-duplicates in an oversized bucket form a core if they lie within half the threshold angle of a centre
    vector. The triangle inequality guarantees they are all linked, so they are counted without pairwise comparison.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    valid_df = select_valid_vectors(vectors)
    aggregates = {"original": F.min("vec_id"), "copies": F.count("*")}
    members_df = stored(
        with_group_summary(
            valid_df, "digest", "vec_id", F.lit(True), **aggregates
        ).drop("digest")
    )
    unique_df = members_df.where(F.col("vec_id") == F.col("original")).drop("original")

    num_vectors, dimensions = unique_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    band_bits = math.ceil(math.log2(max(num_vectors / bucket_size, 1)))
    screener = PairScreener(
        Quantizer(dimensions or 1, seed),
        band_bits,
        min_cosine,
        miss_rate,
        confidence,
        seed,
    )
    encoded_df = stored(
        unique_df.mapInArrow(
            screener.encode, "vec_id long, code binary, buckets array<long>"
        )
    )
    cores_df = _assign_cores(
        _explode_buckets(encoded_df), unique_df, block_size, min_cosine
    )
    tiles_df = _tiles(
        _explode_buckets(encoded_df.join(cores_df.drop("copies"), "vec_id", "left")),
        block_size,
    )
    candidates_df = tiles_df.groupBy(*_TILE_KEY).applyInArrow(
        lambda tile: screener.select(tile), tiles_df.schema
    )
    candidates_by_tile = candidates_df.join(unique_df, "vec_id").groupBy(*_TILE_KEY)
    verified_df = candidates_by_tile.applyInArrow(
        lambda tile: screener.confirm(tile), "original long, links long, hub long"
    )
    core_totals_df = with_group_summary(
        cores_df, "core", "vec_id", F.lit(True), total=F.sum("copies")
    )
    matches_df = stored(
        verified_df.union(
            core_totals_df.select("vec_id", F.col("total") - F.col("copies"), "core")
        )
    )

    edges_df = members_df.select("vec_id", "original").union(
        matches_df.select("hub", "original").distinct()
    )
    components_df = compute_components(
        edges_df.where(F.col("vec_id") != F.col("original")), "vec_id"
    )
    counts_df = members_df.join(
        stored(matches_df.groupBy("original").agg(F.sum("links").alias("links"))),
        "original",
        "left",
    )
    degrees_df = counts_df.select(
        "vec_id", (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    )
    all_vectors_df = (
        vectors.select(id_column("vec_id"))
        .join(degrees_df, "vec_id", "left")
        .fillna({"n_links": 0})
    )
    return with_components(all_vectors_df, components_df, "vec_id")


def _explode_buckets(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.select("*", F.posexplode("buckets").alias(*_BUCKET_KEY)).drop(
        "buckets"
    )


def _assign_cores(
    bucketed_df: DataFrame, unique_df: DataFrame, block_size: int, min_cosine: float
) -> DataFrame:
    """Assign a ``core`` to vectors within half the threshold angle of an oversized bucket's centre.

    A bucket's centre is its member with the lowest hash, and each vector picks the lowest-hash centre in range.
    A cluster of near-duplicates therefore shares one centre even when its members span several buckets.
    """
    centre = F.min_by("vec_id", F.xxhash64("vec_id")).alias("core")
    oversized_df = stored(
        bucketed_df.groupBy(*_BUCKET_KEY)
        .agg(centre, F.count("*").alias("size"))
        .where(F.col("size") > block_size)
    )
    candidates_df = (
        bucketed_df.join(with_join_hint(oversized_df, 32), _BUCKET_KEY)
        .select("vec_id", "core")
        .distinct()
    )
    centres_df = stored(
        unique_df.selectExpr("vec_id AS core", "embedding AS centre").join(
            oversized_df, "core", "left_semi"
        )
    )
    pairs_df = candidates_df.join(unique_df, "vec_id").join(
        with_join_hint(centres_df, 8 * F.size("centre") + 32), "core"
    )
    matches_df = pairs_df.where(
        cosine("embedding", "centre")
        >= math.cos(math.acos(min_cosine) / 2) + _ROUNDING_MARGIN
    )
    return stored(
        matches_df.groupBy("vec_id", "copies").agg(
            F.min_by("core", F.xxhash64("core")).alias("core")
        )
    )


def _tiles(bucketed_df: DataFrame, block_size: int) -> DataFrame:
    """Assign each vector to a ``block`` of its bucket and replicate it for every block it is compared with.

    The last blocks of an oversized bucket are reserved for its largest core and compared only with the other blocks.
    """
    core_counts_df = bucketed_df.groupBy(*_BUCKET_KEY, "core").count()
    largest_core = F.max(F.when(F.col("core").isNotNull(), F.struct("count", "core")))
    stats_df = core_counts_df.groupBy(*_BUCKET_KEY).agg(
        F.sum("count").alias("size"), largest_core.alias("main")
    )
    joined_df = bucketed_df.join(
        with_join_hint(stored(stats_df.where(F.col("size") > block_size)), 48),
        _BUCKET_KEY,
        "left",
    )

    in_core = F.col("core") == F.col("main.core")
    core_size = F.zeroifnull("main.count")
    id_hash = F.hash("vec_id")
    core_blocks = F.ceil(core_size / block_size).cast("int")
    other_blocks = F.coalesce(
        F.ceil((F.col("size") - core_size) / block_size), F.lit(1)
    ).cast("int")
    replicated_df = joined_df.where(other_blocks > 0).select(
        *bucketed_df.columns,
        F.when(in_core, other_blocks + F.pmod(id_hash, core_blocks))
        .otherwise(F.pmod(id_hash, other_blocks))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(in_core, other_blocks).otherwise(other_blocks + core_blocks) - 1,
            )
        ).alias("other"),
    )
    tile_cols = {
        "left_block": F.least("block", "other"),
        "right_block": F.greatest("block", "other"),
    }
    return replicated_df.withColumns(tile_cols).drop("other")


class PairScreener:
    """Executor-side logic for encoding vectors, finding a tile's candidate pairs and verifying them."""

    def __init__(
        self,
        quantizer: Quantizer,
        band_bits: int,
        min_cosine: float,
        miss_rate: float,
        confidence: float,
        seed: int,
    ) -> None:
        self._quantizer = quantizer
        self._min_cosine = min_cosine
        self._confidence = confidence
        num_bands = compute_required_bands(
            2 * quantizer.bits, band_bits, min_cosine, miss_rate
        )
        self._band_bits = np.random.default_rng([seed, 1]).integers(
            2 * quantizer.bits, size=(num_bands, band_bits)
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each vector's binary code and its bucket in every band."""
        for batch in slice_batches(batches, "embedding", _SLICE_VALUES):
            codes = self._quantizer.encode(
                normalize_vectors(batch["embedding"], self._quantizer.dimensions)
            )
            buckets = RaggedArray.of_lengths(
                self._buckets(codes).ravel(), np.full(len(codes), len(self._band_bits))
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "code": matrix_to_binary(codes),
                    "buckets": buckets.lists(),
                }
            )

    def select(self, tile: pa.Table) -> pa.Table:
        """Return the rows of a tile that belong to at least one candidate pair."""
        return tile.take(
            np.flatnonzero(np.bincount(np.concatenate(self._doubtful_pairs(tile))))
        )

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify candidates and return each linked vector's link count and component id (``hub``) within the tile."""
        src, dst = self._doubtful_pairs(tile)
        unit_vectors = normalize_vectors(
            tile["embedding"].combine_chunks(), self._quantizer.dimensions
        )
        is_match = (unit_vectors @ unit_vectors.T)[src, dst] >= self._min_cosine
        src, dst = src[is_match], dst[is_match]

        ids = tile["vec_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        degrees = np.bincount(src, copies[dst], len(ids)) + np.bincount(
            dst, copies[src], len(ids)
        )
        min_ids = np.full(len(ids), ids.max())
        roots = find_component_roots(src, dst, len(ids))
        np.minimum.at(min_ids, roots, ids)
        return pa.table(
            {"original": ids, "links": degrees.astype(np.int64), "hub": min_ids[roots]}
        ).filter(degrees > 0)

    def _doubtful_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs that do not share a core. Each pair is emitted only in the first band it collides in."""
        codes = RaggedArray.of_bytes(tile["code"].combine_chunks()).values.reshape(
            len(tile), -1
        )
        band, _, left_block, right_block = (tile[name][0].as_py() for name in _TILE_KEY)
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == block)
            for block in (left_block, right_block)
        )
        left_codes = self._quantizer.decode(codes[left], LEFT)
        right_codes = self._quantizer.decode(codes[right], RIGHT)
        upper_bound = left_codes.inner_products(
            right_codes
        ) + self._confidence * left_codes.standard_errors(right_codes, self._min_cosine)
        cores = pc.coalesce(tile["core"], tile["vec_id"]).to_numpy()
        is_candidate = (upper_bound >= self._min_cosine) & (
            cores[left, None] != cores[right]
        )
        if left_block == right_block:
            ids = tile["vec_id"].to_numpy()
            is_candidate &= ids[:, None] < ids
        rows, columns = np.nonzero(is_candidate)
        src, dst = left[rows], right[columns]
        for earlier_buckets in self._buckets(codes).T[:band] if len(src) else ():
            no_collision = earlier_buckets[src] != earlier_buckets[dst]
            src, dst = src[no_collision], dst[no_collision]
        return src, dst

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        return self._quantizer.signs(codes)[:, self._band_bits] @ (
            1 << np.arange(self._band_bits.shape[1])
        )


def compute_required_bands(
    code_bits: int, band_bits: int, min_cosine: float, miss_rate: float
) -> int:
    """Return the number of LSH bands needed to miss a pair at ``min_cosine`` with probability at most ``miss_rate``."""
    flip_prob = math.acos(min_cosine) / math.pi
    flip_count_pmf = np.ones(1)
    for _ in range(code_bits):
        flip_count_pmf = np.convolve(flip_count_pmf, [1 - flip_prob, flip_prob])
    band_miss_prob = 1 - (1 - np.arange(code_bits + 1) / code_bits) ** band_bits
    num_bands = 1
    while flip_count_pmf @ band_miss_prob**num_bands > miss_rate:
        num_bands += 1
    return num_bands
