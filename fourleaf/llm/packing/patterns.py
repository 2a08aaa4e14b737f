"""Compute a packing plan from the length histogram alone, so that its cost is independent of corpus size.

A pattern is a small set of lengths that fills a sequence exactly. Non-negative least squares fits each pattern's
repeat count to the histogram, the counts are rounded, and the remaining pieces are packed with best-fit decreasing.
Based on Krell et al., "Efficient sequence packing without cross-contamination", 2021. There are about 60 million
patterns of up to four lengths in 2048 tokens, so the fit maintains a working set: a dynamic program over all
patterns adds those that reduce the squared error, and unused patterns are dropped.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

log = logging.getLogger(__name__)

# Convergence tolerances, relative to a typical initial gradient: the maximum over all patterns and the mean over
# the patterns in use.
_MAX_GRADIENT_TOLERANCE = 5e-3
_MEAN_GRADIENT_TOLERANCE = 5e-4
_ERROR_TOLERANCE = 0.01
_MAX_ENUMERATIONS = 1000
_DESCENT_STEPS = 60
_TABLE_CELLS = 1 << 18


class SequenceLayout(NamedTuple):
    """A layout shared by `repeats` sequences. `contents` lists the pieces of each as (length, copies) pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def _find_candidate_patterns(gain: np.ndarray, depth: int) -> np.ndarray:
    """For each length, find the pattern containing it with the highest total `gain`. Length 0 marks an empty slot."""
    capacity = len(gain) - 1
    chunk_size = max(_TABLE_CELLS // len(gain), 1)
    totals = np.arange(capacity + 1)
    best_gain = gain
    choices = []
    for _ in range(depth - 2):
        # rest_gain[total, length] is the best gain from one fewer slot with lengths summing to total - length.
        rest_gain = sliding_window_view(
            np.concatenate([best_gain[::-1], np.full(capacity, -np.inf, gain.dtype)]),
            len(gain),
        )[::-1]
        choices.append(
            np.concatenate(
                [
                    (rest_gain[start : start + chunk_size] + gain).argmax(axis=1)
                    for start in totals[::chunk_size]
                ]
            )
        )
        best_gain = gain[choices[-1]] + best_gain[totals - choices[-1]]
    columns = [totals[1:]]
    for choice in reversed(choices):
        columns.append(choice[capacity - sum(columns)])
    return np.sort(np.column_stack([*columns, capacity - sum(columns)]))


def _length_usage(
    patterns: np.ndarray, repeats: np.ndarray, num_bins: int
) -> np.ndarray:
    return np.bincount(
        patterns.ravel(), np.repeat(repeats, patterns.shape[1]), num_bins
    )


def _projected_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent. Gram matrix row sums give a stable step size for each pattern."""
    num_bins, lookahead = len(histogram), repeats
    step_sizes = 1 / (
        weights * _length_usage(patterns, np.ones(len(patterns)), num_bins)
    )[patterns].sum(axis=1)
    for step in range(_DESCENT_STEPS):
        weighted_residual = weights * (
            histogram - _length_usage(patterns, lookahead, num_bins)
        )
        repeats, prev_repeats = (
            np.maximum(
                lookahead + step_sizes * weighted_residual[patterns].sum(axis=1), 0
            ),
            repeats,
        )
        lookahead = repeats + step / (step + 3) * (repeats - prev_repeats)
    return repeats


def fit_patterns(histogram: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns of up to `depth` lengths and non-negative repeat counts that approximate `histogram`.

    Errors are weighted by length, since that is how much sequence capacity they affect. The fit converges when no
    pattern reduces the error, the gradient is near zero for the patterns in use, and the error has plateaued.
    """
    weights = np.linspace(0, 1, len(histogram))
    rng = np.random.default_rng(0)
    patterns = np.zeros((0, depth), np.int64)
    repeats = np.zeros(0)
    error = np.inf
    gradient_scale = weights @ histogram / max(np.count_nonzero(histogram), 1)
    for _ in range(_MAX_ENUMERATIONS):
        residual = histogram - _length_usage(patterns, repeats, len(histogram))
        gain, error, prev_error = (
            weights * residual,
            weights @ residual**2 + _ERROR_TOLERANCE,
            error,
        )
        steepest_patterns = _find_candidate_patterns(gain.astype(np.float32), depth)
        is_stationary = (
            repeats @ np.abs(gain[patterns].sum(axis=1))
            <= _MEAN_GRADIENT_TOLERANCE * gradient_scale * repeats.sum()
        )
        if (
            is_stationary
            and gain[steepest_patterns].sum(axis=1).max()
            <= _MAX_GRADIENT_TOLERANCE * gradient_scale
            and error > 0.98 * prev_error
        ):
            break
        # Randomize for diversity: when ranked by the true gain, nearly all new patterns share the same few lengths.
        randomized_gain = np.where(
            gain > 0, weights * rng.uniform(0.5, 1, len(gain)), -1
        ).astype(np.float32)
        randomized_gain[0] = 0
        new_patterns = np.vstack(
            [steepest_patterns, _find_candidate_patterns(randomized_gain, depth)]
        )
        candidates = np.concatenate(
            [patterns, new_patterns[gain[new_patterns].sum(axis=1) > 0]]
        )
        patterns, unique_idx = np.unique(candidates, axis=0, return_index=True)
        repeats = _projected_gradient_descent(
            patterns,
            np.append(repeats, np.zeros(len(new_patterns)))[unique_idx],
            histogram,
            weights,
        )
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
    else:
        log.warning(
            "The pattern fit has not converged; more pieces than necessary may be packed best fit."
        )
    return patterns, repeats


def _round_to_layouts(
    patterns: np.ndarray, repeats: np.ndarray, remaining: list[int]
) -> Iterator[SequenceLayout]:
    """Round the repeat counts, largest first, capped by the `remaining` pieces. Decrements `remaining` in place."""
    for index in np.argsort(-repeats, kind="stable"):
        contents = tuple(Counter(filter(None, patterns[index, ::-1].tolist())).items())
        if num_sequences := min(
            round(repeats[index]),
            *(remaining[length] // copies for length, copies in contents),
        ):
            for length, copies in contents:
                remaining[length] -= copies * num_sequences
            yield SequenceLayout(contents, num_sequences)


def _best_fit_decreasing(histogram: list[int]) -> list[SequenceLayout]:
    """Pack pieces with best-fit decreasing. Sequences with identical contents are filled in bulk."""
    capacity = len(histogram) - 1
    layouts_by_space: list[list[SequenceLayout]] = [[] for _ in range(capacity)] + [
        [SequenceLayout((), sum(histogram))]
    ]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space = next(
                space
                for space in range(length, capacity + 1)
                if layouts_by_space[space]
            )
            contents, repeats = layouts_by_space[free_space].pop()
            copies = min(free_space // length, remaining)
            num_used = min(repeats, remaining // copies)
            layouts_by_space[free_space - copies * length].append(
                SequenceLayout((*contents, (length, copies)), num_used)
            )
            layouts_by_space[free_space] += (
                [SequenceLayout(contents, repeats - num_used)]
                if num_used < repeats
                else []
            )
            remaining -= num_used * copies
    return [layout for layouts in layouts_by_space[:-1] for layout in layouts]


def plan_layouts(histogram: np.ndarray, depth: int = 4) -> list[SequenceLayout]:
    """Return layouts holding exactly histogram[n] pieces of each length n >= 1. The last index is the capacity."""
    if depth < 2:
        raise ValueError("A pattern needs room for at least two lengths.")
    remaining = histogram.tolist()
    fitted_layouts = list(_round_to_layouts(*fit_patterns(histogram, depth), remaining))
    return fitted_layouts + _best_fit_decreasing(remaining)
