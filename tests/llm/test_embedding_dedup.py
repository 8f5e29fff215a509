import math

import numpy as np
import pytest

from fleettune.llm import queries
from fleettune.llm.embedding_dedup import SearchConfig, cluster_embeddings
from fleettune.llm.hubs import find_hubs
from fleettune.llm.quantiser import fit_quantiser
from tests.llm.support import least_reachable, with_extra_columns
from tests.support import collect_sorted_rows, create_df, read_table_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so that its cosine similarity to the original is ``cosine``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = normalize(vectors.astype(np.float32).astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = least_reachable(range(len(unit_vectors)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_lookup_tables_give_distance_to_quantised_vector():
    vectors = normalize(np.random.default_rng(1).normal(size=(600, 32))).astype(
        np.float32
    )
    quantiser = fit_quantiser(vectors, lists=25, cosine=0.95, recall=0.99)
    centroid_distances = np.stack(
        [
            np.linalg.norm(quantiser.residuals(vectors, list_id), axis=1)
            for list_id in range(25)
        ],
        axis=1,
    )
    nearest_distances = np.take_along_axis(
        centroid_distances, quantiser.nearest_lists(vectors, 7), axis=1
    )
    assert np.allclose(nearest_distances, np.sort(centroid_distances)[:, :7], atol=1e-5)
    assert 1 < quantiser.probes < 25

    residuals = quantiser.residuals(vectors, 3)
    codes, errors = quantiser.encode(residuals)
    estimated_distances = np.sqrt(
        np.maximum(quantiser.squared_distances(residuals, codes), 0)
    )
    assert np.allclose(estimated_distances.diagonal(), errors, atol=1e-3)
    assert (
        np.abs(estimated_distances - np.linalg.norm(vectors[:, None] - vectors, axis=2))
        <= errors[:, None] + 1e-3
    ).all()


def test_clusters_match_brute_force_with_skewed_inverted_list(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize(rng.normal(size=(400, 60)))
    chain = [normalize(rng.normal(size=60))]
    for _ in range(30):
        chain.append(rotate_to_cosine(chain[-1], 0.97, rng))
    dense_cluster = rotate_to_cosine(
        np.tile(base_vectors[0], (300, 1)), rng.uniform(0.965, 1, (300, 1)), rng
    )
    near_misses = rotate_to_cosine(base_vectors[1:50], 0.9499, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                chain,
                dense_cluster,
                near_misses,
                dense_cluster[:40],
                dense_cluster[:9],
                1e30 * base_vectors[60:70],
            ]
        )
    )
    clusters_df = cluster_embeddings(
        create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())),
        SearchConfig(list_size=64, block_values=6000),
    )
    assert collect_sorted_rows(clusters_df) == brute_force_dedup(vectors)


def test_large_dense_clusters_and_border_points_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = normalize(rng.normal(size=(2, 16))).repeat(400, axis=0)
    core_points = rotate_to_cosine(centres, 0.995, rng)
    border_points = rotate_to_cosine(
        centres[::8], rng.uniform(0.85, 0.99, (100, 1)), rng
    )
    vectors = rng.permutation(
        np.vstack(
            [
                core_points,
                core_points[:30],
                border_points,
                normalize(rng.normal(size=(300, 16))),
            ]
        )
    )
    assert len(find_hubs(vectors, 0.1, 0.95)) == 2
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, [*enumerate(vectors.tolist()), (9999, [1.0])]
    )
    assert collect_sorted_rows(
        cluster_embeddings(vectors_df, SearchConfig(hub_size=100))
    ) == [*brute_force_dedup(vectors), (9999, 0, 9999, True)]


def test_recall_at_threshold_with_index_fitted_on_sample(spark):
    rng = np.random.default_rng(3)
    originals = normalize(rng.normal(size=(1500, 64)) * np.linspace(0.3, 2, 64))
    vectors = np.vstack([originals, rotate_to_cosine(originals, 0.9501, rng)])
    actual = collect_sorted_rows(
        cluster_embeddings(
            create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())),
            SearchConfig(list_size=50, sample_values=64_000),
        )
    )
    expected = brute_force_dedup(vectors)
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3.0, 0.1]),
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
    ]
    high_dim_rows = [
        (30, [0.0] * 999 + [1.0]),
        (31, [0.0] * 999 + [2.0]),
        (32, [0.0] * 998 + [1.0, 0.0]),
    ]
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        [
            (None, [1.0, 0.0]),
            *enumerate(invalid_vectors * 2),
            *valid_rows,
            *high_dim_rows,
        ],
    )
    assert collect_sorted_rows(
        cluster_embeddings(with_extra_columns(vectors_df, "kept", "point", "n_links"))
    ) == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(14)],
        *[
            (20, 2, 20, True),
            (20, 2, 20, True),
            (21, 2, 20, False),
            (22, 0, 22, True),
            (23, 0, 23, True),
        ],
        *[(30, 1, 30, True), (31, 1, 30, False), (32, 0, 32, True)],
    ]


def test_empty_input_returns_no_clusters(spark):
    assert (
        collect_sorted_rows(cluster_embeddings(create_df(spark, VECTORS_SCHEMA, [])))
        == []
    )


@pytest.mark.parametrize("cosine", [0.95, 0.4])
def test_neighbour_counts_match_brute_force_on_sample_embeddings(
    spark, small_dir, cosine
):
    rows = sorted(
        read_table_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    unit_vectors = normalize(np.array([row["embedding"] for row in rows]))
    expected = [
        (row["vec_id"], degree)
        for row, degree in zip(
            rows, (unit_vectors @ unit_vectors.T >= cosine).sum(axis=1) - 1
        )
    ]
    assert (
        collect_sorted_rows(
            queries.embedding_duplicates(spark, small_dir, cosine), "vec_id", "n_links"
        )
        == expected
    )
