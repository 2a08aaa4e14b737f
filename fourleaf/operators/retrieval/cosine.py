"""Nearest neighbours by cosine similarity, for one block of queries. Queries and items must have a non-zero `vector`."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fourleaf.operators.batches import to_matrix
from fourleaf.operators.retrieval import (
    MATCH_SCHEMA,
    SCORE_TOLERANCE,
    findings,
    score_sort_key,
)

QUERY_COLUMNS = ("query", "restricted", "vector")
ITEM_COLUMNS = ("item", "eligible", "vector")

_ITEMS_PER_MATMUL = 2_000


def normalize_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the `vector` column as a matrix of L2-normalized rows."""
    matrix = to_matrix(rows["vector"])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _nearest_columns(distance: np.ndarray, k: int) -> np.ndarray:
    """Return the `k` nearest column indices per row. Ties go to the lowest index, so duplicates never yield more."""
    kth_distance = np.partition(distance, k - 1, axis=1)[:, k - 1 : k]
    is_closer = distance < kth_distance
    is_tied = distance == kth_distance
    is_tied &= is_tied.cumsum(axis=1, dtype=np.int32) <= k - is_closer.sum(
        axis=1, keepdims=True
    )
    return np.nonzero(is_closer | is_tied)[1].reshape(-1, k)


class TopKAccumulator:
    """Track the top `k` items scored so far for each query in a block.

    Queries may have a `floor`: a score threshold that `k` items are known to reach. Items below it can be pruned.
    """

    def __init__(self, queries: pa.Table | pa.RecordBatch, k: int):
        self._ids = np.asarray(queries["query"])
        self._restricted = np.asarray(queries["restricted"])
        self._directions = normalize_vectors(queries)
        self._k = k
        self._rough = self._directions.astype(np.float32)
        # Upper bound on the float32 rounding error in the dot product of two unit vectors.
        self._slack = (self._rough.shape[1] + 2) * float(
            np.finfo(np.float32).eps
        ) + SCORE_TOLERANCE
        thresholds = (
            queries["floor"]
            if "floor" in queries.column_names
            else pa.nulls(len(queries), pa.float64())
        )
        self._floors = np.asarray(thresholds.fill_null(-np.inf))
        self._items = np.zeros((len(queries), k), np.int64)
        self._scores = np.full((len(queries), k), -np.inf)
        self._scored = np.zeros(len(queries), np.int64)

    def compare(
        self,
        candidates: pa.Table | pa.RecordBatch,
        rows: np.ndarray | slice = slice(None),
    ) -> None:
        """Score the candidate items against the queries at `rows` of the block, and update their top k.

        A single batch changes the top k of few queries. A float32 matrix product finds those that might change,
        and only those are scored exactly and reranked.
        """
        rows = np.arange(len(self._ids))[rows]
        for start in range(0, len(candidates), _ITEMS_PER_MATMUL):
            batch = candidates.slice(start, _ITEMS_PER_MATMUL).sort_by("item")
            item_vectors = normalize_vectors(batch)
            max_scores = (item_vectors.astype(np.float32) @ self._rough[rows].T).max(
                axis=0
            )
            below_threshold = (
                max_scores
                < np.maximum(self._scores[rows, -1], self._floors[rows]) - self._slack
            )
            if not below_threshold.all():
                self._rank(batch, item_vectors, rows[~below_threshold])
            self._scored[rows] += len(batch)

    def _rank(
        self,
        batch: pa.Table | pa.RecordBatch,
        item_vectors: np.ndarray,
        rows: np.ndarray,
    ) -> None:
        similarities = self._directions[rows] @ item_vectors.T
        similarities[np.ix_(self._restricted[rows], ~np.asarray(batch["eligible"]))] = (
            -np.inf
        )
        nearest_indices = _nearest_columns(
            score_sort_key(similarities), min(self._k, len(batch))
        )
        item_ids = np.hstack(
            [self._items[rows], np.asarray(batch["item"])[nearest_indices]]
        )
        scores = np.hstack(
            [
                self._scores[rows],
                np.take_along_axis(similarities, nearest_indices, axis=1),
            ]
        )
        top_indices = np.lexsort((item_ids, score_sort_key(scores)))[:, : self._k]
        self._items[rows], self._scores[rows] = (
            np.take_along_axis(matrix, top_indices, axis=1)
            for matrix in (item_ids, scores)
        )

    def findings(self) -> pa.RecordBatch:
        """Return the accumulated matches and scored-item counts as a `MATCH_SCHEMA` batch."""
        return findings(self._ids, self._items, self._scores, self._scored)


def brute_force_search(query_block: pa.Table, items: DataFrame, k: int) -> DataFrame:
    """Send a block of queries to every item partition and return each partition's top `k` matches per query."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if len(query_block):
            accumulator = TopKAccumulator(query_block, k)
            for batch in batches:
                accumulator.compare(batch)
            yield accumulator.findings()

    return items.select(*ITEM_COLUMNS).mapInArrow(search_partition, MATCH_SCHEMA)
