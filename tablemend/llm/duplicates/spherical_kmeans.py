"""Spherical k-means (Dhillon and Modha, 2001): cosine clustering for matrices of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tablemend.llm.arrays import flatten_lists, offsets_to_row_indices

_ITERATIONS = 8
_SCORES_PER_BATCH = 2_000_000


def normalize_vectors(vectors: pa.Array, dimension: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors, then truncate or zero-pad them to ``dimension``."""
    flattened, offsets = flatten_lists(vectors)
    values = flattened.to_numpy().astype(np.float64)
    rows = offsets_to_row_indices(offsets)
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[rows]
    values /= np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[rows]
    cols = np.arange(len(values)) - offsets[rows]
    in_bounds = cols < dimension
    matrix = np.zeros((len(vectors), dimension))
    matrix[rows[in_bounds], cols[in_bounds]] = values[in_bounds]
    return matrix


def fit_centroids(unit_vectors: np.ndarray, k: int, max_cosine: float) -> np.ndarray:
    """Fit at most ``k`` unit-length centroids. The input rows must be in random order.

    A large group of near-duplicates attracts many centroids, which would split it across cells
    that are never compared. To prevent this, a centroid is dropped if its cosine similarity to an
    earlier one is at least ``max_cosine``.
    """
    unit_vectors = unit_vectors.astype(np.float32)
    centroids = unit_vectors[:k].copy()
    for _ in range(_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums, find_nearest_cells(unit_vectors, centroids, 1)[:, 0], unit_vectors
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    is_distinct = [
        (centroids[:i] @ centroid < max_cosine).all()
        for i, centroid in enumerate(centroids)
    ]
    return centroids[is_distinct]


def find_nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each row's top ``k`` centroids by cosine similarity, unordered."""
    batches = np.array_split(
        unit_vectors, 1 + len(unit_vectors) * len(centroids) // _SCORES_PER_BATCH
    )
    scores = (batch.astype(centroids.dtype) @ centroids.T for batch in batches)
    return np.vstack([np.argpartition(s, -k)[:, -k:].astype(np.int32) for s in scores])
