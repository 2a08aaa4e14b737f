"""Helpers for working with embeddings as matrices of unit vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fourleaf.operators.batches import to_matrix


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a matrix of L2-normalized rows. The vectors must be nonzero and of the same dimension."""
    return _l2_normalize(to_matrix(vectors))


def by_length(rows: pa.Table | pa.RecordBatch) -> dict[int, pa.Table | pa.RecordBatch]:
    """Group rows by the dimension of their `vector` column."""
    dims = pc.list_value_length(rows["vector"]).to_numpy()
    return {dim: rows.filter(dims == dim) for dim in np.unique(dims).tolist()}


def perturb_to_cosine(unit_vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Rotate each unit vector in a random direction so that it has the given cosine similarity to the original.

    One-dimensional vectors cannot be rotated and are returned unchanged.
    """
    if unit_vectors.shape[1] == 1:
        return unit_vectors
    noise = np.random.default_rng(seed).normal(size=unit_vectors.shape)
    orthogonal = _l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal
