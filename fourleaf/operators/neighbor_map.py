"""Two-dimensional t-SNE embedding for tables of any size.

The embedding is fitted on a bounded number of landmarks (van der Maaten and Hinton, "Visualizing data using t-SNE",
2008). Each row's position is then interpolated from its nearest landmarks on the executors, without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fourleaf.operators.batches import to_matrix

_STEPS = 400
_EXAGGERATED_STEPS = 100
_EXAGGERATION = 12
_BISECTION_STEPS = 30
_NUM_NEAREST_LANDMARKS = 8
_ROWS_PER_BATCH = 1024


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1), 0
    )


def _compute_affinities(points: np.ndarray, perplexity: float) -> np.ndarray:
    """Compute symmetric pairwise affinities, tuning each point's kernel bandwidth by bisection to match `perplexity`."""
    sq_distances = _squared_distances(points, points) + np.diag(
        np.full(len(points), np.inf)
    )
    nearest = np.argsort(sq_distances)[:, : min(int(3 * perplexity), len(points) - 1)]
    shifted_distances = np.take_along_axis(
        sq_distances, nearest, axis=1
    ) - sq_distances.min(axis=1, keepdims=True)
    log_precision = np.zeros((len(points), 1))
    for step in range(_BISECTION_STEPS):
        probabilities = np.exp(-shifted_distances * np.exp(log_precision))
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        entropy = -(probabilities * np.log(probabilities + 1e-300)).sum(
            axis=1, keepdims=True
        )
        log_precision += np.sign(entropy - np.log(perplexity)) * 16 / 2**step
    affinities = np.zeros(sq_distances.shape, np.float32)
    np.put_along_axis(affinities, nearest, probabilities, axis=1)
    return (affinities + affinities.T) / (2 * len(points))


def fit_tsne(landmarks: np.ndarray, perplexity: float) -> np.ndarray:
    """Fit a 2D embedding of the landmarks by gradient descent, initialized from their first two coordinates."""
    embedding = (landmarks[:, :2] * 1e-4 / (landmarks[:, 0].std() or 1)).astype(
        np.float32
    )
    if len(landmarks) < 2:
        return embedding
    affinities = _compute_affinities(landmarks, perplexity)
    velocity = 0
    for step in range(_STEPS):
        exaggeration = _EXAGGERATION if step < _EXAGGERATED_STEPS else 1
        kernel = 1 / (1 + _squared_distances(embedding, embedding))
        forces = (
            affinities - kernel / (exaggeration * (kernel.sum() - len(embedding)))
        ) * kernel
        velocity = 0.8 * velocity + len(embedding) * (
            forces @ embedding - forces.sum(axis=1, keepdims=True) * embedding
        )
        embedding = embedding + velocity
    return embedding


def interpolate_position(
    points: Column, landmarks: np.ndarray, embedding: np.ndarray
) -> Column:
    """Embed each point at the inverse-distance weighted mean position of its nearest landmarks.

    Landmarks embedded far from the point's nearest landmark are down-weighted.
    """

    def interpolate_batch(batch: np.ndarray) -> np.ndarray:
        sq_distances = _squared_distances(batch, landmarks)
        nearest = np.argpartition(
            sq_distances, range(min(_NUM_NEAREST_LANDMARKS, len(landmarks)))
        )[:, :_NUM_NEAREST_LANDMARKS]
        embedded_sq_distances = (
            (embedding[nearest] - embedding[nearest[:, :1]]) ** 2
        ).sum(axis=2)
        weights = (
            1
            / (np.take_along_axis(sq_distances, nearest, axis=1) + 1e-9) ** 2
            / (1 + embedded_sq_distances)
        )
        return np.einsum(
            "ij,ijk->ik",
            weights / weights.sum(axis=1, keepdims=True),
            embedding[nearest],
        )

    @F.arrow_udf("array<double>")
    def position(vectors: pa.Array) -> pa.Array:
        batches = np.array_split(
            to_matrix(vectors), -(-len(vectors) // _ROWS_PER_BATCH)
        )
        return pa.array(list(np.vstack(list(map(interpolate_batch, batches)))))

    return position(points)
