import math

import numpy as np
import pytest

from kerbline.llm import embedding_dedup
from kerbline.llm.embedding_dedup import HyperplaneLSH, dedup_embeddings
from tests.llm.samples import find_connected_components
from tests.support import NAN, assert_rows_equal

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def brute_force_dedup(
    ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    return [
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]


def test_links_and_components_match_brute_force(scattered):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(30, 16))
    loose_clusters = centroids[rng.integers(30, size=250)] + rng.normal(
        0, 0.27, (250, 16)
    )
    dense_cluster = centroids[0] + rng.normal(0, 0.05, (70, 16))
    vectors = np.vstack(
        [loose_clusters, dense_cluster, np.repeat(loose_clusters[:1], 160, axis=0)]
    )
    labels = rng.integers(2, size=len(vectors))
    ids = rng.permutation(len(vectors))
    expected = brute_force_dedup(ids, vectors, labels)

    vectors_df = scattered(
        zip(ids.tolist(), vectors.tolist(), labels.tolist()), VECTORS_SCHEMA
    )
    assert_rows_equal(
        dedup_embeddings(
            vectors_df, group_col="label", miss_rate=1e-6, block_rows=12
        ).select(RESULT_COLUMNS),
        expected,
    )


def test_links_are_exact_across_adjacent_clusters(table):
    rng = np.random.default_rng(5)
    angles = np.concatenate([rng.uniform(0, 1.5, 400), rng.uniform(2.5, 2.7, 50)])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]) * rng.uniform(
        0.1, 10, (len(angles), 1)
    )
    ids = rng.permutation(len(vectors))
    labels = np.zeros(len(vectors), int)
    vectors_df = table(
        zip(ids.tolist(), vectors.tolist(), labels.tolist()), VECTORS_SCHEMA
    )
    result = dedup_embeddings(vectors_df, miss_rate=1e-8, block_rows=40)
    assert_rows_equal(
        result.select(RESULT_COLUMNS), brute_force_dedup(ids, vectors, labels)
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(table, monkeypatch):
    rng = np.random.default_rng(4)
    original_tiles = embedding_dedup._tiles
    tile_counts = []

    def count_tiles(*args):
        tile_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(embedding_dedup, "_tiles", count_tiles)
    vectors = rng.normal(size=16) + rng.normal(0, 0.001, (5000, 16))
    result = dedup_embeddings(
        table(
            [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())],
            VECTORS_SCHEMA,
        )
    )
    assert_rows_equal(
        result.select(RESULT_COLUMNS),
        [(vec_id, 4999, 0, vec_id == 0) for vec_id in range(5000)],
    )
    assert tile_counts[0] < len(vectors)


@pytest.mark.parametrize("bits", [8, 20])
def test_lsh_recall_at_threshold_matches_configured_miss_rate(bits):
    rng = np.random.default_rng(1)
    planes = np.linalg.qr(rng.normal(size=(4000, 64, 2)))[0]
    left = planes[:, :, 0]
    right = planes @ [0.93, math.sqrt(1 - 0.93**2)]
    hasher = HyperplaneLSH(bits, 0.93, miss_rate=0.02, seed=1)
    assert 0.96 < (hasher.keys(left) == hasher.keys(right)).any(axis=1).mean() < 0.995


def test_edge_cases(table):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, math.inf]]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], 1),
        (20, [1.0, 0.0], 1),
        (21, [1.0, -0.0], 1),
        (22, [1e300, 1e299], 1),
    ]
    rows += [
        (23, [1.0, 0.0], None),
        (24, [1.0, 0.0], None),
        (25, [1.0, 0.0], 2),
        (26, [1.0, 0.0, 0.0], 1),
    ]
    vectors_df = table([*rows, (None, [1.0, 0.0], 1)], VECTORS_SCHEMA).selectExpr(
        "*", "'x' AS kept", "'y' AS id", "7 AS `a.b`"
    )
    result = dedup_embeddings(vectors_df, group_col="label")
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 23, 24, 25, 26]]
    assert_rows_equal(
        result.select(RESULT_COLUMNS),
        [
            *singletons,
            (20, 2, 20, True),
            (21, 2, 20, False),
            (22, 2, 20, False),
            [None] * 4,
        ],
    )
    assert sorted(result.columns) == sorted(
        ["embedding", "label", "id", "a.b", *RESULT_COLUMNS]
    )


def test_empty_input(table):
    assert dedup_embeddings(table([], VECTORS_SCHEMA)).collect() == []
