"""Near-duplicate text detection using SimHash and a meet-in-the-middle Hamming search.

Two fingerprints within the Hamming radius share a bit-flip variant within half the radius of both. Each
distinct fingerprint is expanded into its variants, and collisions are verified and emitted as edges.

Variants are shuffled in groups. A variant's cell ID is the XOR of its bit fields, so a fingerprint's 2,081
variants at radius 4 map to a few dozen to a few hundred cells. Only one row per fingerprint and cell is
shuffled, and the cell's task enumerates the variants. The number of cells scales with the total variant
count and does not affect the result.
"""

import operator
from functools import lru_cache, partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logtally.folders import materialize
from logtally.functions.columns import ColumnOrName
from logtally.llm.batches import lengths_to_offsets, apply_text_kernel
from logtally.llm.corpus import row_hash, unique_column_name
from logtally.llm.groups import with_component_leader
from logtally.operators.graph import find_local_roots
from logtally.operators.skew import salted_join, salt_bitmask, with_salt
from logtally.session import SHUFFLE_PARTITIONS
from logtally.shipping import ship_library

SHINGLE_WORDS, MAX_DISTANCE = 4, 4

_HASH_SEED = 42
_VARIANTS_PER_CELL = 2**20
_SHINGLE_BATCH_SIZE = 2**16


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of fingerprints at most ``max_distance`` bits apart.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint`` (64 bits as a long),
    ``component_id`` (the component's minimum ID, null only if all IDs are null) and ``leads`` (whether the
    row has that minimum ID, with ties broken by the lowest text hash). Null, empty and blank texts have
    fingerprint 0 and share a component. Fingerprints are deduplicated before the search.
    Duplicate rows and null IDs are preserved, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        fingerprint("text", shingle_words).alias("node"),
    )
    fingerprints = materialize(
        with_salt(fingerprints, "doc_id", F.spark_partition_id()), "fingerprints"
    )
    leader_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min(leader_key).alias("first"), salt_bitmask()
        ),
        "nodes",
    )
    components = with_component_leader(
        nodes, find_hamming_edges(nodes.select("node"), max_distance)
    )
    return salted_join(fingerprints, components, ["node"]).select(
        "doc_id",
        "text_hash",
        F.col("node").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
        (leader_key == F.col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one leader row per ``near_duplicates`` component, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    components = near_duplicates(docs, shingle_words, max_distance)
    leaders = (
        components.filter("leads")
        .select(F.concat_ws(":", "doc_id", "text_hash").alias(key_col))
        .distinct()
    )
    keyed = docs.withColumn(key_col, F.concat_ws(":", "doc_id", F.xxhash64("text")))
    # The window and the join share one shuffle, and each task drops its duplicates map-side before it.
    dedup_window = Window.partitionBy(key_col).orderBy(row_hash(docs, without=["text"]))
    deduplicated = keyed.withColumn(rank_col, F.row_number().over(dedup_window)).filter(
        F.col(rank_col) == 1
    )
    return deduplicated.join(leaders, key_col, "left_semi").drop(key_col, rank_col)


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Repeated shingles count every time. Words are split on ASCII whitespace and only A-Z is lowercased.
    A text with fewer than ``shingle_words`` words is a single shingle, and a text with no words returns 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_text_kernel(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, variants_per_cell: int = _VARIANTS_PER_CELL
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct fingerprints in ``node``.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "the distance must be from 0 to 6 bits; beyond that a ball has too many variants"
        )
    ship_library(nodes.sparkSession)
    num_variants = nodes.count() * len(_flip_masks(max_distance))
    cell_bits = max(1, (num_variants // variants_per_cell).bit_length())

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node")
        fingerprints = cell["node"].to_numpy().view(np.uint64)
        a, b = _find_close_pairs(
            fingerprints, cell["bundle"].to_numpy(), max_distance, cell_bits
        )
        roots = find_local_roots(a, b, len(fingerprints))
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        return pa.table(
            {
                "a": cell["node"].take(roots[non_roots]),
                "b": cell["node"].take(non_roots),
            }
        )

    # Rows are small but expensive to process, so AQE must not coalesce their partitions.
    num_partitions = min(
        2**cell_bits, int(nodes.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    )
    cell_deltas = F.lit(np.unique(_flip_masks_by_cell(max_distance, cell_bits)[0]))
    bucketed = nodes.select(
        "node", _cell_id(F.col("node"), cell_bits).alias("home")
    ).repartition(num_partitions, "home")
    exploded = bucketed.withColumn("bundle", F.explode(cell_deltas))
    cells = exploded.select(
        "node", "bundle", F.col("home").bitwiseXOR(F.col("bundle")).alias("cell")
    )
    return (
        cells.repartition(num_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(find_cell_edges, "a long, b long")
        .distinct()
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(fingerprint_bits, texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shifted = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)),
            np.uint64,
        )
        bit_counts = sum(
            np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.int32)
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE)
        )
        row_bits[:] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def _find_close_pairs(
    fingerprints: np.ndarray, cell_deltas: np.ndarray, max_distance: int, cell_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs into one cell's fingerprints, verified to be within ``max_distance``.

    Fingerprints that share a variant are paired only with the one nearest to it (the hub), not with each
    other. One member of any close pair is within ``max_distance // 2`` bits of some shared variant, so
    both members are within ``max_distance`` of that variant's hub.
    """
    mask_cells, masks = _flip_masks_by_cell(max_distance, cell_bits)
    starts = np.searchsorted(mask_cells, cell_deltas)
    ends = np.searchsorted(mask_cells, cell_deltas, "right")
    offsets = lengths_to_offsets(ends - starts)
    source_idx = np.repeat(np.arange(len(fingerprints)), ends - starts)
    variants = (
        fingerprints[source_idx]
        ^ masks[np.arange(offsets[-1]) + (starts - offsets[:-1])[source_idx]]
    )

    sorted_variants = np.sort(variants)
    shared_variants = pa.array(
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    )
    is_collision = pc.is_in(pa.array(variants), shared_variants).to_numpy(
        zero_copy_only=False
    )
    source_idx = source_idx[is_collision]
    variants = variants[is_collision]
    nearest_first = np.lexsort(
        (np.bitwise_count(variants ^ fingerprints[source_idx]), variants)
    )
    source_idx = source_idx[nearest_first]
    variants = variants[nearest_first]
    hubs = source_idx[np.searchsorted(variants, variants)]
    hubs, neighbors = np.divmod(
        np.unique(hubs * len(fingerprints) + source_idx), len(fingerprints)
    )
    within_distance = (
        np.bitwise_count(fingerprints[hubs] ^ fingerprints[neighbors]) <= max_distance
    )
    return hubs[within_distance], neighbors[within_distance]


def _flip_masks(max_distance: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``ceil(max_distance / 2)`` bits set."""
    bit_sets = (
        positions
        for count in range((max_distance + 1) // 2 + 1)
        for positions in combinations(range(64), count)
    )
    return np.array(
        [sum(1 << position for position in positions) for positions in bit_sets],
        np.uint64,
    )


@lru_cache(maxsize=4)
def _flip_masks_by_cell(
    max_distance: int, cell_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each flip mask's ``_cell_id`` and the masks themselves, both sorted by cell ID.

    Applying a mask XORs a fingerprint's cell ID with the mask's cell ID.
    """
    masks = _flip_masks(max_distance)
    cells = (
        reduce(operator.xor, (masks >> shift for shift in range(0, 64, cell_bits)))
        & 2**cell_bits - 1
    )
    order = np.argsort(cells, kind="stable")
    return cells[order].astype(np.int64), masks[order]


def _cell_id(value: Column, cell_bits: int) -> Column:
    fields = (F.shiftrightunsigned(value, shift) for shift in range(0, 64, cell_bits))
    return reduce(lambda left, right: left.bitwiseXOR(right), fields).bitwiseAND(
        2**cell_bits - 1
    )
