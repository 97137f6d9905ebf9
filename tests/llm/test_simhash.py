"""Tests for SimHash grouping against a brute-force, all-pairs reference."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logtally.llm import queries, simhash
from tests.comparing import rows
from tests.llm.corpora import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)


def reference_simhash(text, size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, x in fingerprints.items()
        for b, y in fingerprints.items()
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark, size):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, "five words tie their bits"]
    fingerprints_df = documents(spark, texts).withColumn(
        "print", simhash.fingerprint("text", size)
    )
    assert [
        value % 2**64 for value in collect_by_doc_id(fingerprints_df, "print")
    ] == [reference_simhash(text, size) for text in texts]


@pytest.mark.parametrize(
    ("distance", "variants_per_cell"),
    [(0, 50), (1, 900), (3, 10**7), (4, 10**7), (4, 5000), (5, 10**6)],
)
def test_ball_hashing_components_match_brute_force(spark, distance, variants_per_cell):
    rng = random.Random(distance)
    fingerprints = {0, -1}
    for _ in range(40):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.choice([1, distance, distance + 1])
                )
            )
            fingerprints.add(fingerprint - 2**63)
    nodes = spark.createDataFrame([(value,) for value in fingerprints], "node long")
    edges = rows(simhash.find_hamming_edges(nodes, distance, variants_per_cell))
    expected = find_near_duplicate_pairs(
        {value: value for value in fingerprints}, distance
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


def test_dense_cluster_has_bounded_edge_count(spark):
    nodes = spark.range(4096).select((F.col("id") * 0x10001).alias("node"))
    edges = rows(simhash.find_hamming_edges(nodes, 4))
    assert len(edges) < 20 * 4096
    assert {node for edge in edges for node in edge} == {
        i * 0x10001 for i in range(4096)
    }


def test_deduplication_keeps_one_row_per_component(spark, as_if_large):
    first, second, third = (generate_prose(seed, 3000) for seed in range(3))
    texts = {9: first, 4: first.upper(), 6: first + " more", 7: second, 2: None, 3: " "}
    docs = documents(
        spark,
        [*texts.values(), second, third, third, first],
        [*texts, 7, None, None, None],
    )
    components_df = simhash.near_duplicates(docs).select("doc_id", "component_id")
    assert set(rows(components_df)) == {
        (9, 4),
        (4, 4),
        (6, 4),
        (None, 4),
        (7, 7),
        (2, 2),
        (3, 2),
        (None, None),
    }
    assert rows(simhash.drop_near_duplicates(docs)) == [
        (None, third),
        (2, None),
        (4, first.upper()),
        (7, second),
    ]


def test_sample_groups_match_brute_force(spark, sample_dir, sample_docs):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"]) for doc in sample_docs
    }
    components = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert rows(queries.simhash_groups(spark, sample_dir)) == expected
