"""Tests for near-duplicate embedding detection, checked against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from callstrata.llm.binary_codes import train_encoder, learn_rotation, unit_vectors
from callstrata.llm.embeddings import near_duplicate_vectors
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def table(spark, matrix):
    return make_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA).repartition(3)


def brute_force_cosine_dedup(matrix):
    normalised = unit_vectors(matrix)
    adjacency = (normalised @ normalised.T >= 0.95) & ~np.eye(
        len(normalised), dtype=bool
    )
    components = reference_connected_components(
        range(len(normalised)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]


@pytest.mark.parametrize("offset", [0.0, 1.0])
def test_high_recall_and_no_false_positives_near_threshold(spark, offset):
    rng = np.random.default_rng(1)
    originals = unit_vectors(rng.standard_normal((800, 48)) + offset)
    matrix = np.vstack(
        [originals, originals + 0.047 * rng.standard_normal(originals.shape)]
    ).astype(np.float32)
    actual = np.array(
        collect_sorted_rows(
            near_duplicate_vectors(table(spark, matrix)), "vec_id", "n_links"
        )
    )[:, 1]
    expected = np.array(
        [n_links for _, n_links, _, _ in brute_force_cosine_dedup(matrix)]
    )
    assert (
        400 < expected.sum() < 1200
        and (actual <= expected).all()
        and actual.sum() >= 0.99 * expected.sum()
    )


@pytest.mark.parametrize("noise", [0.03, 0.14, 0.2])
def test_large_groups_are_counted_exactly_across_blocks(spark, small_batches, noise):
    rng = np.random.default_rng(2)
    base_vectors = rng.standard_normal((100, 32))
    near_duplicates = base_vectors[0] + noise * rng.standard_normal((150, 32))
    duplicates = [near_duplicates[:9], [base_vectors[1]] * 70, 3 * base_vectors[:5]]
    matrix = rng.permutation(
        np.vstack([base_vectors, near_duplicates, *duplicates])
    ).astype(np.float32)
    result_df = near_duplicate_vectors(
        table(spark, matrix), recall=0.9999, block_rows=32
    )
    assert collect_sorted_rows(result_df) == brute_force_cosine_dedup(matrix)


def test_counts_huge_near_duplicate_group_without_materialising_pairs(spark):
    rng, group_size = np.random.default_rng(4), 60_000
    matrix = np.vstack(
        [
            1 + 0.05 * rng.standard_normal((group_size, 24)),
            rng.standard_normal((500, 24)),
        ]
    )
    counts_df = (
        near_duplicate_vectors(table(spark, matrix)).groupBy("n_links", "kept").count()
    )
    assert collect_sorted_rows(counts_df) == [
        (0, True, 500),
        (group_size - 1, False, group_size - 1),
        (group_size - 1, True, 1),
    ]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows_2d = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38, 1e36]),
        (22, [1e-44, 0.0]),
        (23, [-1.0, 0.0]),
    ]
    extra_rows = [(30, [1.0, 0.0, 0.0]), (31, [1.0, 0.01, 0.0]), (None, [1.0, 0.0])]
    vectors_df = with_conflicting_columns(
        make_df(
            spark, [*enumerate(invalid_vectors), *rows_2d, *extra_rows], VECTORS_SCHEMA
        )
    )
    assert collect_sorted_rows(
        near_duplicate_vectors(vectors_df), "vec_id", "n_links", "component_id"
    ) == [
        *((vec_id, 0, vec_id) for vec_id in range(12)),
        (20, 2, 20),
        (21, 2, 20),
        (22, 2, 20),
        (23, 0, 23),
        (30, 1, 30),
        (31, 1, 30),
    ]


@pytest.mark.parametrize("copies", [0, 3])
def test_handles_empty_input_and_single_distinct_vector(spark, copies):
    result_df = near_duplicate_vectors(table(spark, np.ones((copies, 16))))
    assert collect_sorted_rows(result_df) == [
        (vec_id, copies - 1, 0, vec_id == 0) for vec_id in range(copies)
    ]


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    rng = np.random.default_rng(3)
    clusters = np.repeat(rng.standard_normal((40, 16)), 25, axis=0)
    sample = unit_vectors(clusters + 1 + rng.normal(0, 0.2, (1000, 16)))
    centred = sample - sample.mean(axis=0)
    rotation = learn_rotation(centred, rng)
    random_rotation = np.linalg.qr(rng.standard_normal((16, 16)))[0]
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert (
        np.abs(centred @ rotation).sum()
        > 1.05 * np.abs(centred @ random_rotation).sum()
    )
    bit_means = (
        train_encoder(sample, 8, 0.95, 0.99).keys(sample)[:, :, None] >> np.arange(8)
        & 1
    ).mean(axis=0)
    assert 0.3 < bit_means.min() and bit_means.max() < 0.7
