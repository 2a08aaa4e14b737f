"""Overlapping vector clusters, with a cluster count that scales with the table size.

Vectors are split into two subspaces, each with its own k-means centroids, and a cluster is a pair of centroids.
With k centroids per subspace there are k * k clusters, so both the model size and the cost per vector grow only
with the square root of the cluster count.
"""

from __future__ import annotations

import numpy as np

_KMEANS_ITERATIONS = 10
_BATCH_ROWS = 1024


def _centroid_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score the centroids for each point so that a higher score means a smaller Euclidean distance."""
    return points @ centroids.T - (centroids**2).sum(axis=1) / 2


def _split_into_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(points, len(points) // _BATCH_ROWS + 1)


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _centroid_scores(batch, centroids).argmax(axis=1)
                for batch in _split_into_batches(points)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def fit_centroids(sample: np.ndarray, centroids_per_subspace: int) -> list[np.ndarray]:
    """Fit k-means centroids for both subspaces. The sample must be in random order."""
    return [
        _fit_kmeans(subvectors, centroids_per_subspace)
        for subvectors in np.array_split(sample, 2, axis=1)
    ]


def nearest_clusters(
    vectors: np.ndarray, centroids: list[np.ndarray], overlap: int
) -> np.ndarray:
    """Return the ids of each vector's `overlap` nearest clusters, or of all clusters if there are fewer."""
    assignments = []
    for batch in _split_into_batches(vectors):
        subspace_scores = [
            _centroid_scores(subvectors, codebook)
            for subvectors, codebook in zip(np.array_split(batch, 2, axis=1), centroids)
        ]
        top_indices = [np.argsort(-scores)[:, :overlap] for scores in subspace_scores]
        first_scores, second_scores = (
            np.take_along_axis(scores, indices, axis=1)
            for scores, indices in zip(subspace_scores, top_indices)
        )
        cluster_ids = (
            top_indices[0][:, :, None] * len(centroids[1]) + top_indices[1][:, None, :]
        ).reshape(len(batch), -1)
        cluster_scores = (first_scores[:, :, None] + second_scores[:, None, :]).reshape(
            len(batch), -1
        )
        assignments.append(
            np.take_along_axis(
                cluster_ids, np.argsort(-cluster_scores)[:, :overlap], axis=1
            )
        )
    return np.concatenate(assignments)


def shared_cluster_rate(
    vectors: np.ndarray,
    paired_vectors: np.ndarray,
    centroids: list[np.ndarray],
    overlap: int,
) -> float:
    """Return the fraction of vectors that share at least one cluster with their paired vector."""
    left_clusters, right_clusters = (
        nearest_clusters(side, centroids, overlap) for side in (vectors, paired_vectors)
    )
    return (
        (np.diff(np.sort(np.hstack([left_clusters, right_clusters]))) == 0)
        .any(axis=1)
        .mean()
    )
