"""Signature trees over a bounded number of sets, with dual-tree traversal to find similar pairs.

Each leaf encodes a set as a bitmap. An inner node holds the OR of its children's bitmaps and the range of their
sizes. The overlap of any two sets under a pair of nodes is bounded by the number of bits the nodes share and by
each node's maximum size, so the pair is pruned when that bound is too low even for their smallest sets. Every
shingle that occurs more than once has its own bit, which makes the same test exact at the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from fourleaf.llm.texts import factorize, offsets_to_row_indices, row_sums

_FAN_OUT = 4
_BATCH_WORDS = 1 << 18


class TreeLevel(NamedTuple):
    """One level of a signature tree. `largest` counts only shingles that also occur in another set."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def _build_leaves(shingles: np.ndarray, offsets: np.ndarray) -> TreeLevel:
    token_ids = factorize(shingles)
    is_repeated = np.bincount(token_ids) > 1
    is_shared = is_repeated[token_ids]
    n_words = is_repeated.sum() // 64 + 1
    bit_idx = (np.cumsum(is_repeated) - 1)[token_ids[is_shared]]
    bitmaps = np.zeros((len(offsets) - 1, n_words), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        offsets_to_row_indices(offsets)[is_shared] * n_words + bit_idx // 64,
        1 << (bit_idx % 64).astype(np.uint64),
    )
    return TreeLevel(bitmaps, np.diff(offsets), row_sums(is_shared, offsets))


def _build_tree(
    leaves: TreeLevel, leaf_indices: np.ndarray, capacity: int
) -> list[TreeLevel]:
    """Build the levels over the selected leaves, bottom-up, to the height of a tree with `capacity` leaves."""
    levels = [TreeLevel(*(values[leaf_indices] for values in leaves))]
    while _FAN_OUT ** (len(levels) - 1) < capacity:
        group_starts = np.arange(0, len(levels[-1].smallest), _FAN_OUT)
        reductions = zip((np.bitwise_or, np.minimum, np.maximum), levels[-1])
        levels.append(
            TreeLevel(
                *(ufunc.reduceat(values, group_starts) for ufunc, values in reductions)
            )
        )
    return levels


def _traverse(
    left: list[TreeLevel], right: list[TreeLevel], threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield the leaf pairs that meet the threshold, as (2, n) arrays. A self-join yields each pair once."""
    numerator, denominator = threshold.as_integer_ratio()
    batch_size = max(_BATCH_WORDS // left[0].bitmaps.shape[1], 1)
    child_pairs = np.indices((_FAN_OUT, _FAN_OUT)).reshape(2, 1, -1)
    stack = [(len(left) - 1, np.zeros((2, 1), np.int64))]
    while stack:
        level, pairs = stack.pop()
        left_nodes = left[level]
        right_nodes = right[level]
        # overlap / (left_size + right_size - overlap) >= threshold, solved for the overlap and rounded up.
        min_overlap = -(
            -numerator
            * (left_nodes.smallest[pairs[0]] + right_nodes.smallest[pairs[1]])
            // (numerator + denominator)
        )
        size_mask = (
            np.minimum(left_nodes.largest[pairs[0]], right_nodes.largest[pairs[1]])
            >= min_overlap
        )
        pairs = pairs[:, size_mask]
        min_overlap = min_overlap[size_mask]
        overlap = np.bitwise_count(
            left_nodes.bitmaps[pairs[0]] & right_nodes.bitmaps[pairs[1]]
        ).sum(axis=1, dtype=np.int64)
        pairs = pairs[:, overlap >= min_overlap]
        if level == 0:
            yield pairs[:, pairs[0] < pairs[1]] if left is right else pairs
            continue
        a, b = children = (pairs[:, :, None] * _FAN_OUT + child_pairs).reshape(2, -1)
        in_bounds = (a < len(left[level - 1].smallest)) & (
            b < len(right[level - 1].smallest)
        )
        children = children[:, in_bounds & (a <= b) if left is right else in_bounds]
        stack += [
            (level - 1, children[:, start : start + batch_size])
            for start in range(0, children.shape[1], batch_size)
        ]


def find_similar_pairs(
    shingles: np.ndarray, offsets: np.ndarray, is_right: np.ndarray, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield all pairs of non-empty sets with a Jaccard similarity of at least `threshold`, as (2, n) index arrays.

    If `is_right` flags any sets, only pairs of one flagged and one unflagged set are returned.
    """
    leaves = _build_leaves(shingles, offsets)
    # Similar sets tend to have the same minimum and maximum hash, so this sort order makes them siblings.
    order = np.lexsort(
        (leaves.smallest, shingles[offsets[1:] - 1], shingles[offsets[:-1]])
    )
    left_idx = order[~is_right[order]]
    right_idx = order[is_right[order]] if is_right.any() else left_idx
    left = _build_tree(leaves, left_idx, len(order))
    right = _build_tree(leaves, right_idx, len(order)) if is_right.any() else left
    return (
        np.stack([left_idx[a], right_idx[b]])
        for a, b in _traverse(left, right, threshold)
    )
