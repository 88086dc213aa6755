"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillroll.llm.embedding_dedup import dedup_embeddings

RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def make_vectors_df(spark, ids, vectors):
    columns = [
        pa.array(ids, pa.int64()),
        pa.array(list(vectors), pa.list_(pa.float64())),
    ]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"])).coalesce(2)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id in components
    ]


def test_links_are_counted_once_across_cells_and_tiles(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))
    vectors = centroids[np.r_[np.zeros(120, int), rng.integers(40, size=160)]]
    vectors = np.tile(vectors + 0.35 * rng.normal(size=vectors.shape), (2, 1))[:340]

    # With 3 probes over 5 cells, any two vectors share a cell, so no pair can be missed.
    vectors_df = make_vectors_df(spark, range(len(vectors)), vectors)
    result_df = dedup_embeddings(vectors_df, probes=3, cells=5, tile_bytes=200_000)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_dedup(vectors)


@pytest.mark.parametrize("tile_bytes", [2**22, 2**26])
def test_merges_transitive_links_across_tile_blocks(spark, tile_bytes):
    vectors = np.random.default_rng(2).normal(size=(2500, 8))
    vectors_df = make_vectors_df(spark, range(len(vectors)), vectors)
    result_df = dedup_embeddings(vectors_df, probes=2, cells=3, tile_bytes=tile_bytes)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_dedup(vectors)


def test_finds_all_links_in_dense_clusters(spark):
    rng = np.random.default_rng(3)
    # One cluster fits inside a dense core, one crosses its core's boundary, and one has no core.
    clusters = [
        l2_normalise(rng.normal(size=(1, 64)))
        + noise_scale * rng.normal(size=(size, 64))
        for size, noise_scale in ((1000, 0.015), (500, 0.028), (300, 0.038))
    ]
    vectors = np.concatenate([*clusters, clusters[0][:50], rng.normal(size=(1200, 64))])
    result_df = dedup_embeddings(
        make_vectors_df(spark, range(len(vectors)), vectors), tile_bytes=2**21
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_dedup(vectors)


def test_finds_link_when_quantisation_zeroes_shared_dimensions(spark):
    shared_values = [0.49] * 20_000
    vectors = np.array(
        [[127, 0, *shared_values], [127, 70, *shared_values], [0, -127, *shared_values]]
    )
    assert brute_force_dedup(vectors) != brute_force_dedup(vectors.round())
    result_df = dedup_embeddings(make_vectors_df(spark, range(3), vectors))
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_dedup(vectors)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng, num_pairs = np.random.default_rng(1), 3000
    vectors = l2_normalise(rng.normal(size=(num_pairs, 64)))
    noise = rng.normal(size=(num_pairs, 64))
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosine = np.where(np.arange(num_pairs) < 2000, 0.9 + 1e-9, 0.9 - 1e-9)[:, None]
    neighbours = cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
    result_df = dedup_embeddings(
        make_vectors_df(spark, range(2 * num_pairs), np.r_[vectors, neighbours])
    )
    link_counts = np.array(
        [count for _, count in collect_sorted_rows(result_df, "vec_id", "n_links")]
    )
    assert link_counts[:2000].mean() >= 0.99
    assert not link_counts[2000:num_pairs].any()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    cases = [
        *[(1, [1.0, 0.0], 4, 1)] * 2,
        (7, [0.0, -1.0], 1, 7),
        (8, [-0.0, -1.0], 1, 7),
        (9, [1.0], 0, 9),
        (2, [1e300, 1e299], 4, 1),
        (3, [1e-300, -0.0], 4, 1),
        (None, [2.0, 0.0], 4, 1),
        (None, [-1.0, 0.0], 0, None),
        (4, [1.0, 0.0, 0.0], 0, 4),
        (5, [0.0] * 5000 + [1.0], 1, 5),
        (6, [0.0] * 5000 + [2.0], 1, 5),
        *[
            (vec_id, vector, 0, vec_id)
            for vec_id, vector in enumerate(invalid_vectors, 10)
        ],
    ]
    ids, vectors, *_ = zip(*cases)
    result_df = dedup_embeddings(
        with_conflicting_columns(make_vectors_df(spark, ids, vectors))
    )
    expected = [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, _, n_links, component_id in cases
    ]
    assert_same_rows(collect_sorted_rows(result_df, *RESULT_COLUMNS), expected)
    assert_columns_preserved(result_df)


def test_handles_empty_input(spark):
    assert dedup_embeddings(make_vectors_df(spark, [], [])).collect() == []
