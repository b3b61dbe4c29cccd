"""Tests that embedding near-duplicate detection has high recall and no false positives."""

import math

import numpy as np
import pytest

from tablemend.llm.duplicates import embeddings
from tablemend.llm.duplicates.embeddings import cluster_embeddings
from tablemend.llm.duplicates.jobs import near_duplicate_embeddings
from tablemend.sources.literals import create_literal_df
from tests.llm import support
from tests.llm.support import collect_ordered_by_id, label_connected_components
from tests.support.tables import read_rows, collect_sorted_tuples

COLUMNS = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_cosines(vectors, cosines, rng):
    """Generate vectors with exactly these cosine similarities to the given unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def compute_exact_adjacency(vectors):
    return (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)


def deduplicate_brute_force(vectors):
    adjacency = compute_exact_adjacency(vectors)
    clusters = enumerate(label_connected_components(adjacency))
    return [
        (vec_id, adjacency[vec_id].sum(), cluster_id, vec_id == cluster_id)
        for vec_id, cluster_id in clusters
    ]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            3
            * make_vectors_with_cosines(
                base_vectors, rng.uniform(0.948, 0.952, 2000), rng
            ),
        ]
    )
    clusters = cluster_embeddings(
        create_literal_df(spark, enumerate(vectors.tolist()), COLUMNS)
    )
    actual = np.array(collect_ordered_by_id(clusters, "n_links", "vec_id"))
    expected = compute_exact_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum() > 1500


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("least_cosine", [0.995, 0.98], ids=["clique", "wider"])
def test_skewed_cluster_is_split_into_blocks_and_counted_exactly(spark, least_cosine):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(2400, 32)))
    dense_cluster = make_vectors_with_cosines(
        base_vectors[[7] * 1000], rng.uniform(least_cosine, 1, 1000), rng
    )
    vectors = rng.permutation(
        np.vstack([base_vectors, dense_cluster, dense_cluster[[0] * 200]])
    )
    df = create_literal_df(spark, enumerate(vectors.tolist()), COLUMNS)
    assert len(dense_cluster) > 3 * embeddings._MIN_BLOCK_ROWS
    assert collect_sorted_tuples(cluster_embeddings(df)) == deduplicate_brute_force(
        vectors
    )


def test_blocks_within_a_clique_are_not_paired(spark):
    members = spark.range(10_005).selectExpr(
        "id AS node", "array(3) AS cells", "if(id > 4, 3, NULL) clique"
    )
    assert (
        embeddings._assign_blocks(members, block_rows=100).count() == 10_000 + 5 * 101
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_vectors = [
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0, 1.1],
        [1.0, 1.0, 0.0],
        [0.0, 0.0, 1.0],
    ]
    df = create_literal_df(spark, enumerate(invalid_vectors + valid_vectors), COLUMNS)
    assert collect_sorted_tuples(cluster_embeddings(df)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((vec_id, 2, 12, vec_id == 12) for vec_id in (12, 13, 14)),
        *((vec_id, 0, vec_id, True) for vec_id in (15, 16)),
    ]


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [(3, [1.0, 0.0]), (3, [1.0, 0.0]), (None, [1.0, -0.0]), (None, [0.0, 1.0])]
    rows = support.add_placeholder_columns(
        create_literal_df(spark, rows, COLUMNS), "id vector cell kept"
    )
    assert collect_sorted_tuples(cluster_embeddings(rows)) == [
        (None, 0, None, True),
        (None, 2, 3, False),
        (3, 2, 3, True),
        (3, 2, 3, True),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_keeps_all_rows_when_no_vector_is_valid(spark, rows):
    assert cluster_embeddings(create_literal_df(spark, rows, COLUMNS)).where(
        "kept"
    ).count() == len(rows)


def test_job_matches_brute_force(spark, small_dir):
    rows = sorted(read_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert collect_sorted_tuples(
        near_duplicate_embeddings(spark, small_dir)
    ) == deduplicate_brute_force(vectors)
