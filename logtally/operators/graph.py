"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.folders import materialize
from logtally.shipping import ship_library

# A task merges this many Arrow batches of edges at a time, which bounds its memory usage.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the edges ``(a, b)`` with a ``component``, identified by one of its member nodes.

    Each iteration partitions the edges by node and computes local components within each task.
    Nodes seen by several tasks connect those components, forming a smaller graph for the next
    iteration. Local roots are chosen at random, so even a long chain contracts by a constant factor
    per iteration. Every iteration is materialized to truncate the lineage.
    """
    ship_library(edges.sparkSession)
    labels_by_iteration = []
    for iteration in count(1):
        symmetric_edges = edges.select(
            F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b")
        )
        # Unlike plain repartitioning, rebalancing splits a high-degree node's edges across tasks. The
        # full sort keeps chunk boundaries, and therefore local labels, deterministic on task retry.
        rebalanced = symmetric_edges.hint("rebalance", "a").sortWithinPartitions(
            "a", "b"
        )
        local_components = rebalanced.mapInArrow(
            _make_local_merger(iteration), "node bigint, piece bigint"
        )
        node_window = Window.partitionBy("node").orderBy("piece")
        merged = local_components.withColumns(
            {
                "component": F.first("piece").over(node_window),
                "is_first": F.row_number().over(node_window) == 1,
            }
        )
        merged = materialize(merged, "components")
        labels_by_iteration.append(
            merged.filter("is_first").select("node", "component")
        )
        cross_edges = merged.filter(F.col("piece") != F.col("component"))
        if cross_edges.isEmpty():
            break
        edges = cross_edges.select("piece", "component").toDF("a", "b").distinct()

    labels = labels_by_iteration.pop()
    for previous_labels in reversed(labels_by_iteration):
        # Both sides are freshly shuffled, so AQE skew join handling can split a giant component.
        relabelled = previous_labels.join(
            labels.toDF("component", "later"), "component", "left"
        )
        labels = relabelled.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return labels


def find_local_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Map nodes 0 to ``size - 1`` to the smallest node in their component, using union-find on local edges ``(a, b)``."""
    parent = np.arange(size)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        a, b = parent[a], parent[b]
    return parent


def _make_local_merger(seed: int):
    """Return a ``mapInArrow`` function that labels each chunk's nodes with a random root of their local component."""

    def hash_nodes(nodes: np.ndarray) -> np.ndarray:
        # Multiplication by an odd number and xorshift are both bijective on 64 bits, so hashes cannot collide.
        bits = nodes.view(np.uint64)
        for factor in np.random.default_rng(seed).integers(
            1 << 63, size=2, dtype=np.uint64
        ):
            bits = bits * (factor | np.uint64(1))
            bits ^= bits >> np.uint64(32)
        return bits

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            endpoints = np.concatenate(
                [batch[side].to_numpy() for side in "ab" for batch in chunk]
            )
            _, first_indices, ranks = np.unique(
                hash_nodes(endpoints), return_index=True, return_inverse=True
            )
            nodes, (a, b) = endpoints[first_indices], np.split(ranks, 2)
            yield pa.record_batch(
                {"node": nodes, "piece": nodes[find_local_roots(a, b, len(nodes))]}
            )

    return merge
