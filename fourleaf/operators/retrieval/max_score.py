"""Exact top-k search over one shard's posting lists, with dynamic pruning.

A term's contribution is bounded by its list's maximum impact. Lists are scanned in descending order of that bound.
Once the remaining bounds sum to less than the k-th best score, the remaining lists are only probed for existing
candidates that can still reach it. (MaxScore: Turtle and Flood, "Query evaluation: strategies and optimizations", 1995.)
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fourleaf.operators.retrieval import SCORE_TOLERANCE, findings, score_sort_key


class _PostingLists:
    """Inverted index over a shard's `items`, which are indexed in ascending id order."""

    def __init__(
        self,
        items: np.ndarray,
        n_lists: int,
        lists: np.ndarray,
        holders: np.ndarray,
        impacts: np.ndarray,
    ):
        self.items = items
        self._holders = items.searchsorted(holders)
        self._impacts = impacts
        self._starts = lists.searchsorted(np.arange(n_lists + 1))
        self._keys = lists * len(items) + self._holders
        self._ceilings = np.zeros(n_lists)
        np.maximum.at(self._ceilings, lists, impacts)
        self._totals = np.zeros(len(items))
        self._is_met = np.zeros(len(items), bool)

    def _look_up(
        self, lists: np.ndarray, term_freqs: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Return the total score that the given posting lists contribute to each item."""
        keys = lists[:, None] * len(self.items) + items
        positions = self._keys.searchsorted(keys).clip(max=len(self._keys) - 1)
        return (
            term_freqs[:, None]
            * self._impacts[positions]
            * (self._keys[positions] == keys)
        ).sum(axis=0)

    def _read(self, list_id: int, term_freq: int) -> np.ndarray:
        """Add a full posting list to the score accumulators and return the previously unseen items."""
        span = slice(*self._starts[list_id : list_id + 2])
        item_indices = self._holders[span]
        new_items = item_indices[~self._is_met[item_indices]]
        self._is_met[new_items] = True
        self._totals[item_indices] += term_freq * self._impacts[span]
        return new_items

    def best(
        self, terms: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` items that may reach `threshold`, their scores, and the number of items scored."""
        lists, term_freqs = np.unique(
            terms[self._starts[terms] < self._starts[terms + 1]], return_counts=True
        )
        scan_order = np.argsort(-self._ceilings[lists] * term_freqs, kind="stable")
        lists = lists[scan_order]
        term_freqs = term_freqs[scan_order]
        remaining_bounds = (
            np.cumsum((self._ceilings[lists] * term_freqs)[::-1])[::-1]
            + SCORE_TOLERANCE
        )

        seen, n_read = np.empty(0, np.int64), 0
        while n_read < len(lists) and remaining_bounds[n_read] >= threshold:
            seen = np.append(seen, self._read(lists[n_read], term_freqs[n_read]))
            n_read += 1
            if len(seen) >= k:
                top_items = seen[np.argpartition(self._totals[seen], -k)[-k:]]
                threshold = max(
                    threshold,
                    (
                        self._totals[top_items]
                        + self._look_up(lists[n_read:], term_freqs[n_read:], top_items)
                    ).min(),
                )

        # Items that match no term score 0. Ties are broken by id, so only the first k of them can qualify.
        unmatched = np.flatnonzero(~self._is_met[: len(seen) + k])[
            : k if threshold <= SCORE_TOLERANCE else 0
        ]
        candidates = np.append(seen, unmatched)
        scores = self._totals[candidates]
        self._totals[seen], self._is_met[seen] = 0, False
        for i in range(n_read, len(lists)):
            can_qualify = scores + remaining_bounds[i] >= threshold
            candidates = candidates[can_qualify]
            scores = scores[can_qualify] + self._look_up(
                lists[i : i + 1], term_freqs[i : i + 1], candidates
            )
        top_indices = np.lexsort((candidates, score_sort_key(scores)))[:k]
        return self.items[candidates[top_indices]], scores[top_indices], len(seen)


def posting_searcher(
    lists: pa.Table, k: int
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """Build a search function over a shard's (term, postings) rows for batches of (query, restricted, tokens, floor).

    The null term's posting list contains every item in the shard.
    """
    terms = lists["term"].combine_chunks()
    postings = lists["postings"].combine_chunks()
    list_ids = pc.list_parent_indices(postings).to_numpy()
    item_ids, eligible, impacts = (
        np.asarray(postings.flatten().field(name))
        for name in ("item", "eligible", "impact")
    )
    is_null_term = np.asarray(terms.is_null())[list_ids]

    @cache
    def get_index(restricted: bool) -> _PostingLists:
        mask = eligible | (not restricted)
        return _PostingLists(
            item_ids[mask & is_null_term],
            len(terms),
            list_ids[mask],
            item_ids[mask],
            impacts[mask],
        )

    def search_batch(queries: pa.RecordBatch) -> pa.RecordBatch:
        flat_term_ids = (
            pc.index_in(queries["tokens"].flatten(), terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        query_terms = np.split(
            flat_term_ids, np.cumsum(pc.list_value_length(queries["tokens"]))
        )
        thresholds = queries["floor"].fill_null(-np.inf).to_pylist()
        items = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), -np.inf)
        n_scored = np.zeros(len(queries), np.int64)
        for row, (restricted, term_ids, threshold) in enumerate(
            zip(queries["restricted"].to_pylist(), query_terms, thresholds)
        ):
            top_items, top_scores, n_scored[row] = get_index(restricted).best(
                term_ids[term_ids >= 0], k, threshold
            )
            items[row, : len(top_items)], scores[row, : len(top_items)] = (
                top_items,
                top_scores,
            )
        return findings(np.asarray(queries["query"]), items, scores, n_scored)

    return search_batch
