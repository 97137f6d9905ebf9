"""Cluster embeddings that share a label and meet a cosine similarity threshold.

Exact duplicates are collapsed, and each distinct vector is materialized with its binary code and correction
factor. Vectors are compared in tiles of bounded size, where the codes estimate the cosine similarity and only
pairs whose confidence bound reaches the threshold are recomputed exactly. Each tile emits link counts and a
spanning forest rather than the pairs themselves.

To limit the number of tiles, each label is bucketed by random-hyperplane LSH, with enough bands to meet the
allowed false negative probability. Oversized buckets are split into parts, and each pair of parts forms a
tile. Parts are compared block by block: large parts reduce shuffle volume, and small blocks reduce memory use.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.functions.columns import zero_if_null
from logtally.llm import binary_codes
from logtally.llm.batches import from_bytes, map_slices, get_string_buffers
from logtally.llm.groups import with_component_leader
from logtally.operators.graph import find_local_roots
from logtally.operators.skew import (
    salted_join,
    broadcast_or_salted_join,
    salt_bitmask,
    with_salt,
)

_BLOCKS_PER_PART = 4
_PAIRS_PER_ROW = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for the near-duplicate search.

    Pairs below ``min_cosine`` are never linked. A pair exactly at the threshold is missed with probability at
    most ``risk``, regardless of table size, and more similar pairs are missed far less often. Each task
    compares two blocks of up to ``block_rows`` vectors at a time.
    """

    min_cosine: float = 0.93
    risk: float = 1e-6
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_cosine <= 1 and 0 < self.risk < 1 and self.block_rows > 0):
            raise ValueError(
                "the cosine and the risk must lie between 0 and 1, and a block needs rows"
            )

    def layout(self, size_bits: int) -> tuple[int, int]:
        """Return the band count and bits per band that minimize block comparisons for ``2**size_bits`` vectors."""
        layouts = [
            (binary_codes.num_bands_required(b, self.min_cosine, self.risk / 2), b)
            for b in range(size_bits + 1)
        ]
        return min(
            layouts,
            key=lambda layout: layout[0]
            * max(1, 2 ** (size_bits - layout[1]) / self.block_rows),
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` for each row of ``vec_id``, ``embedding`` and ``label``.

    ``n_links`` is the number of other rows directly linked to the row, including duplicate rows.
    ``component_id`` is the minimum non-null id in its connected component, including its own. A row has no
    links if its label is null, or its vector is null, empty, all zeros or contains a null or non-finite
    element. Vectors of different lengths are never linked, and the threshold is inclusive. Other columns
    are ignored, and empty input returns no rows.
    """
    keyed = _with_vector_keys(embeddings)
    duplicate_groups = keyed.filter("key is not null").groupBy("key", "space", "vector")
    nodes = duplicate_groups.agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), salt_bitmask()
    )
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, search)

    tiles = _replicate_to_tiles(
        materialize(_quantize_nodes(nodes, search), "codes"), search
    ).groupBy("space", "band", "bucket", "tile")
    tile_results = materialize(
        tiles.applyInArrow(compare, "node long, root long, links long"), "links"
    )
    edges = (
        tile_results.filter("node != root")
        .select("node", "root")
        .toDF("a", "b")
        .distinct()
    )
    degrees = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    clustered = with_component_leader(nodes.drop("space", "vector"), edges).join(
        degrees, "node", "left"
    )
    return salted_join(keyed, clustered, ["key"], "left").select(
        "vec_id",
        zero_if_null(F.col("copies") - 1 + zero_if_null("links")).alias("n_links"),
        F.coalesce("leader", "vec_id").alias("component_id"),
    )


def _with_vector_keys(embeddings: DataFrame) -> DataFrame:
    """Add ``space`` (a hash of label and vector length) and, for valid vectors, a deduplication ``key``."""
    # Shuffle float vectors in single precision, and upcast them only for the arithmetic.
    is_float = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float else "array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    space = F.unhex(F.md5(F.to_json(F.struct("label", F.size(vector).alias("length")))))
    key = F.struct(
        *(
            F.xxhash64(F.lit(half), space, vector).alias(half)
            for half in ("high", "low")
        )
    )
    keyed = embeddings.select(
        "vec_id",
        F.when(is_valid, key).alias("key"),
        space.alias("space"),
        vector.alias("vector"),
    )
    return with_salt(keyed, "vec_id")


def _quantize_nodes(nodes: DataFrame, search: SimilarityConfig) -> DataFrame:
    salted = with_salt(nodes.select("node", "copies", "space", "vector"), "node")
    space_sizes = salted.groupBy("space").agg(
        F.floor(F.log2(F.count("*"))).alias("size_bits"), salt_bitmask()
    )
    with_sizes = broadcast_or_salted_join(salted, space_sizes, ["space"]).select(
        "node", "copies", "space", "vector", "size_bits"
    )
    passthrough_schema = ", ".join(map(" ".join, with_sizes.drop("size_bits").dtypes))
    output_schema = f"{passthrough_schema}, code binary, factor float, keys array<long>"
    return map_slices(
        with_sizes, "vector", partial(_encode, search=search), output_schema
    )


def _encode(rows: pa.RecordBatch, search: SimilarityConfig) -> pa.RecordBatch:
    shapes = np.stack(
        [rows["vector"].value_lengths().to_numpy(), rows["size_bits"].to_numpy()],
        axis=1,
    )
    batches = []
    for shape in np.unique(shapes, axis=0):
        group = rows.filter((shapes == shape).all(axis=1)).drop_columns("size_bits")
        unit_vectors = _to_unit_vectors(group["vector"])
        row_offsets = np.arange(len(group) + 1)
        codes, factors = binary_codes.quantize(
            binary_codes.rotate(unit_vectors, search.seed)
        )
        band_keys = binary_codes.compute_band_keys(
            unit_vectors, *search.layout(int(shape[1])), search.seed
        )
        batches.append(
            group.append_column(
                "code",
                from_bytes(codes.ravel(), row_offsets * codes.shape[1], pa.binary()),
            )
            .append_column("factor", pa.array(factors))
            .append_column(
                "keys",
                pa.ListArray.from_arrays(
                    row_offsets * band_keys.shape[1], band_keys.ravel()
                ),
            )
        )
    return pa.concat_batches(batches)


def _replicate_to_tiles(quantized: DataFrame, search: SimilarityConfig) -> DataFrame:
    """Replicate each vector to every tile that pairs its ``part`` with a part of the same bucket."""
    bucket_cols = ["space", "band", "bucket"]
    rows_per_part = _BLOCKS_PER_PART * search.block_rows
    banded = with_salt(
        quantized.select("*", F.posexplode("keys").alias("band", "bucket")), "node"
    )
    part_counts = banded.groupBy(*bucket_cols).agg(
        F.ceil(F.count("*") / rows_per_part).alias("parts"), salt_bitmask()
    )
    with_counts = broadcast_or_salted_join(
        banded, part_counts.filter("parts > 1"), bucket_cols, "left"
    ).fillna({"parts": 1})
    part = F.pmod(F.xxhash64("node", "band"), F.col("parts"))
    replicated = with_counts.withColumns(
        {"part": part, "keys": F.slice("keys", 1, F.col("band"))}
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tile = F.least("part", "other") * F.col("parts") + F.greatest("part", "other")
    side = F.sign(F.col("part") - F.col("other")).cast("byte")
    return replicated.withColumns({"tile": tile, "side": side}).drop(
        "parts", "part", "other"
    )


def _compare_tile(tile: pa.Table, search: SimilarityConfig) -> pa.Table:
    """Return the root (minimum reachable node) and linked row count of each vector with links in the tile.

    ``side`` is -1 for the tile's first part, 1 for its second, and 0 if a part is compared with itself.
    """
    (tile,) = tile.sort_by("node").combine_chunks().to_batches()
    nodes, copies, sides, factors = (
        tile[name].to_numpy() for name in ("node", "copies", "side", "factor")
    )
    unit_vectors = _to_unit_vectors(tile["vector"])
    codes = get_string_buffers(tile["code"])[0].reshape(len(tile), -1)
    rotated = binary_codes.rotate(unit_vectors, search.seed)
    thresholds = search.min_cosine - binary_codes.error_bound(
        factors, 8 * codes.shape[1], search.min_cosine, search.risk / 2
    )
    earlier_band_keys = tile["keys"].flatten().to_numpy().reshape(len(tile), -1).T

    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _iter_block_pairs(sides, search.block_rows):
        is_candidate = (
            binary_codes.estimate_inner_products(
                codes[left], factors[left], rotated[right]
            )
            >= thresholds[left, None]
        )
        a, b = np.nonzero(np.triu(is_candidate, 1) if left is right else is_candidate)
        # Count a pair that collides in several bands only in the first of them.
        for band_keys in earlier_band_keys:
            is_new_pair = band_keys[left[a]] != band_keys[right[b]]
            a, b = a[is_new_pair], b[is_new_pair]
        is_linked = (
            _cosine_similarities(unit_vectors[left], unit_vectors[right], a, b)
            >= search.min_cosine
        )
        a, b = left[a[is_linked]], right[b[is_linked]]
        degrees += (
            np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
        ).astype(np.int64)
        roots = find_local_roots(roots[a], roots[b], len(tile))[roots]
    return pa.table({"node": nodes, "root": nodes[roots], "links": degrees}).filter(
        degrees > 0
    )


def _iter_block_pairs(
    sides: np.ndarray, block_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over pairs of row index blocks that cover each of the tile's comparisons exactly once."""

    def split_into_blocks(side: int) -> list[np.ndarray]:
        indices = np.flatnonzero(sides == side)
        return [
            indices[start : start + block_rows]
            for start in range(0, len(indices), block_rows)
        ]

    return (
        product(split_into_blocks(-1), split_into_blocks(1))
        if sides.any()
        else combinations_with_replacement(split_into_blocks(0), 2)
    )


def _cosine_similarities(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute exact cosine similarities for row pairs. With many pairs, one full matrix product is cheaper."""
    if len(left_idx) > _PAIRS_PER_ROW * len(left):
        return (left @ right.T)[left_idx, right_idx]
    return np.einsum("ij,ij->i", left[left_idx], right[right_idx])


def _to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    return binary_codes.normalize_vectors(
        vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    )
