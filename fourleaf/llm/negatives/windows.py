"""Per-task scoring: score a block of anchors against a shard of rows and keep the top k in each score window.

Each anchor has a small number of windows, each a range of scores. Once a window holds k rows, its lower bound is raised
above its k-th score, so nearly all later scores are pruned by two comparisons and never sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fourleaf.llm.negatives.residues import (
    select_primes,
    exact_inner_products,
    to_residues,
)
from fourleaf.llm.texts import factorize, lengths_to_offsets, places

CANDIDATE_SCHEMA = pa.schema(
    {"anchor": pa.int64(), "window": pa.int32(), "id": pa.int64(), "score": pa.int64()}
)
LOWEST_SCORE = -(1 << 63)
HIGHEST_SCORE = (1 << 63) - 1

# Sized so that a tile of scores fits in the CPU cache.
_ANCHORS_PER_TILE = 128
_ROWS_PER_TILE = 512


def _pad_to_matrix(lists: pa.ChunkedArray, fill_value: float) -> np.ndarray:
    """Convert lists to the rows of a matrix padded with `fill_value`. The matrix has at least one column."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), lengths.max(initial=1)), fill_value)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


class _TopKSelector:
    """Tracks the running top `k` rows per anchor and window. Rows must be offered in tie-breaking order."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int):
        self._lows = lows.copy()
        self._highs = highs
        self._k = k
        self.best = np.empty((4, 0), np.int64)

    def offer(
        self, scores: np.ndarray, is_eligible: np.ndarray, row_offset: int
    ) -> None:
        """Merge a tile of scores into `best`, which has one (anchor, window, row, score) column per selected row."""
        is_candidate = (
            is_eligible
            & (scores >= self._lows.min(axis=1)[:, None])
            & (scores <= self._highs.max(axis=1)[:, None])
        )
        anchor, column = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
        score = scores[anchor, column]
        match_idx, window = (
            (self._lows[anchor] <= score[:, None])
            & (score[:, None] <= self._highs[anchor])
        ).nonzero()
        if not len(match_idx):
            return
        entries = np.hstack(
            [
                self.best,
                [
                    anchor[match_idx],
                    window,
                    row_offset + column[match_idx],
                    score[match_idx],
                ],
            ]
        )
        group_id = np.ravel_multi_index(entries[:2], self._lows.shape)
        entries = entries[:, np.lexsort((-entries[3], group_id))]
        rank = places(lengths_to_offsets(np.bincount(group_id)))
        self.best = entries[:, rank < self._k]
        anchor, window, _, kth_score = entries[:, rank == self._k - 1]
        self._lows[anchor, window] = kth_score + 1


def _iter_tiles(begin: int, end: int, tile_size: int) -> Iterator[slice]:
    return (
        slice(start, min(start + tile_size, end))
        for start in range(begin, end, tile_size)
    )


def _score_tiles(
    anchors: pa.Table, rows: pa.Table, scale: float, k: int, same_label: bool
) -> Iterator[pa.Table]:
    sort_keys = [
        (name, "ascending") for name in (("label", "id") if same_label else ("id",))
    ]
    anchors, rows = anchors.sort_by(sort_keys), rows.sort_by(sort_keys)
    labels = factorize(
        pa.concat_arrays([*rows["label"].chunks, *anchors["label"].chunks])
    )
    row_labels, anchor_labels = np.split(labels, [len(rows)])
    anchor_ids = anchors["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    lows = _pad_to_matrix(anchors["lows"], HIGHEST_SCORE)
    highs = _pad_to_matrix(anchors["highs"], LOWEST_SCORE)
    left, right = (
        np.floor(_pad_to_matrix(table["vector"], 0.0) * scale)
        for table in (anchors, rows)
    )
    left, right = left[:, : right.shape[1]], right[:, : left.shape[1]]
    primes = select_primes(left, right)
    left = to_residues(left, primes)
    right = to_residues(right, primes)

    for anchor_tile in _iter_tiles(0, len(anchors), _ANCHORS_PER_TILE):
        selector = _TopKSelector(lows[anchor_tile], highs[anchor_tile], k)
        row_range = (0, len(rows))
        if same_label:
            matching_rows = np.flatnonzero(
                np.isin(row_labels, anchor_labels[anchor_tile])
            )
            row_range = (
                matching_rows.min(initial=len(rows)),
                matching_rows.max(initial=0) + 1,
            )
        for row_tile in _iter_tiles(*row_range, _ROWS_PER_TILE):
            labels_match = anchor_labels[anchor_tile, None] == row_labels[row_tile]
            is_eligible = (
                labels_match & (anchor_ids[anchor_tile, None] != row_ids[row_tile])
                if same_label
                else ~labels_match
            )
            selector.offer(
                exact_inner_products(left[:, anchor_tile], right[:, row_tile], primes),
                is_eligible,
                row_tile.start,
            )
        anchor, window, row, score = selector.best
        yield pa.table(
            [
                anchors["anchor"].take(anchor_tile.start + anchor),
                window,
                row_ids[row],
                score,
            ],
            CANDIDATE_SCHEMA,
        )


def _bucket_by_length(table: pa.Table) -> list[pa.Table]:
    """Bucket rows by vector length so that padding within a bucket at most doubles any vector."""
    exponents = np.frexp(pc.list_value_length(table["vector"]).to_numpy())[1]
    return [table.filter(exponents == exponent) for exponent in np.unique(exponents)]


def top_k_per_window(
    anchors: pa.Table, rows: pa.Table, scale: float, k: int, same_label: bool
) -> pa.Table:
    """Return a small superset of the top `k` rows for each `anchor` and each of its `lows` to `highs` windows.

    If `same_label` is set, eligible rows have the anchor's label and a different `id`; otherwise they have a
    different label.
    """
    results = (
        _score_tiles(*buckets, scale, k, same_label)
        for buckets in product(_bucket_by_length(anchors), _bucket_by_length(rows))
    )
    return pa.concat_tables(
        [CANDIDATE_SCHEMA.empty_table(), *chain.from_iterable(results)]
    )
