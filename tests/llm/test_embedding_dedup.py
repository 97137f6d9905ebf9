"""Test embedding deduplication against an all-pairs reference and verify quantization error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import binary_codes, queries
from logtally.llm.embedding_dedup import SimilarityConfig, find_near_duplicate_vectors
from logtally.llm.statements import EMBEDDING_GROUPS_SQL
from tests.comparing import assert_matches_sql, rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_at_cosine(unit_vector, cosine, rng):
    orthogonal = rng.standard_normal(len(unit_vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write synthetic vectors: chains of near-threshold pairs, a dense cluster, duplicates and invalid rows."""
    rng, data = np.random.default_rng(0), []
    for label, dimensions in ((1, 48), (2, 48), (2, 70)):
        for vector in binary_codes.normalize_vectors(
            rng.standard_normal((30, dimensions))
        ):
            for _ in range(5):
                vector = make_vector_at_cosine(
                    vector, rng.choice([0.9299, 0.9301, 0.97]), rng
                )
                data.append(((vector * rng.uniform(0.1, 9)).tolist(), label))
    data += [(make_vector_at_cosine(vector, 0.97, rng).tolist(), 2) for _ in range(60)]
    data += [data[3]] * 40 + [(data[3][0], 2), (data[3][0], None), (data[3][0], None)]
    data += [
        (invalid, 1)
        for invalid in (
            None,
            [],
            [0.0, 0.0],
            [1.0, None],
            [1.0, math.nan],
            [1.0, -math.inf],
        )
    ] * 2
    dataset_dir = tmp_path_factory.mktemp("planted")
    input_rows = [
        (int(vec_id), *row) for vec_id, row in zip(rng.permutation(len(data)), data)
    ]
    spark.createDataFrame(input_rows, SCHEMA).write.parquet(
        str(dataset_dir / "embeddings.parquet")
    )
    return str(dataset_dir)


def test_estimates_are_unbiased_and_within_error_bound():
    rng = np.random.default_rng(1)
    (vector,) = binary_codes.normalize_vectors(rng.standard_normal((1, 40)))
    pair = np.stack([vector, make_vector_at_cosine(vector, 0.9, rng)])
    errors = []
    margins = []
    for seed in range(1000):
        rotated = binary_codes.rotate(pair, seed)
        codes, factors = binary_codes.quantize(rotated[:1])
        errors.append(
            binary_codes.estimate_inner_products(codes, factors, rotated[1:]).item()
            - 0.9
        )
        margins.append(binary_codes.error_bound(factors, 64, 0.9, risk=0.02).item())
    assert abs(np.mean(errors)) < 4 * np.std(errors) / math.sqrt(len(errors))
    assert np.mean(np.add(errors, margins) < 0) <= 0.02


def test_error_bound_prunes_nearly_all_unrelated_pairs():
    rotated = binary_codes.rotate(
        binary_codes.normalize_vectors(
            np.random.default_rng(2).standard_normal((600, 64))
        ),
        0,
    )
    codes, factors = binary_codes.quantize(rotated[:300])
    upper_bounds = (
        binary_codes.estimate_inner_products(codes, factors, rotated[300:])
        + binary_codes.error_bound(factors, 64, 0.93, 1e-6)[:, None]
    )
    assert np.mean(upper_bounds >= 0.93) < 0.001


def test_tile_replication_is_bounded_for_billions_of_vectors():
    bands, bits = SimilarityConfig().layout(size_bits=32)
    assert bands * max(1, 2 ** (32 - bits) / SimilarityConfig().block_rows) < 300


def test_embedding_groups_match_all_pairs_reference(spark, sample_dir, planted_dir):
    for dataset_dir in (sample_dir, planted_dir):
        assert_matches_sql(
            queries.embedding_groups(spark, dataset_dir),
            EMBEDDING_GROUPS_SQL,
            dataset_dir,
        )


def test_floats_are_compared_in_double_precision(spark):
    # Adjacent float32 values give cosines with (1, 0) too close to the threshold for float32 to resolve.
    boundary = np.float32(math.tan(math.acos(0.93)))
    y_values = [float(boundary + step * np.spacing(boundary)) for step in range(-4, 5)]
    data = [
        (2 * n + y_scale, [1.0, y_scale * y], n)
        for n, y in enumerate(y_values)
        for y_scale in (0, 1)
    ]
    groups_df = find_near_duplicate_vectors(
        spark.createDataFrame(data, SCHEMA.replace("double", "float"))
    )
    expected = [int(1 / math.hypot(1, y) >= 0.93) for y in y_values for _ in range(2)]
    assert [n_links for _, n_links, _ in rows(groups_df)] == expected and set(
        expected
    ) == {0, 1}


@pytest.mark.parametrize(("block_rows", "is_banded"), [(32, False), (3, True)])
def test_banding_and_tiling_count_each_edge_once(
    spark, as_if_large, planted_dir, block_rows, is_banded
):
    config = SimilarityConfig(block_rows=block_rows)
    assert (config.layout(size_bits=7)[0] > 1) == is_banded
    groups_df = find_near_duplicate_vectors(
        spark.read.parquet(f"{planted_dir}/embeddings.parquet"), config
    )
    assert_matches_sql(
        groups_df.withColumn("kept", F.expr("vec_id = component_id")),
        EMBEDDING_GROUPS_SQL,
        planted_dir,
    )


def test_handles_duplicate_rows_null_ids_extreme_magnitudes_and_column_collisions(
    spark,
):
    data = [
        (4, [1e200, 1e200], 1),
        (4, [1e200, 1e200], 1),
        (None, [1e-200, 1e-200], 1),
        (None, [1.0, -1.0], 1),
    ]
    colliding_cols = dict.fromkeys(
        ("key", "salt", "node", "vector", "space", "n_links", "component_id"),
        F.lit("mine"),
    )
    groups_df = find_near_duplicate_vectors(
        spark.createDataFrame(data, SCHEMA).withColumns(colliding_cols)
    )
    assert rows(groups_df) == [(None, 0, None), (None, 2, 4), (4, 2, 4), (4, 2, 4)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
