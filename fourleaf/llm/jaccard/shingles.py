"""Convert texts to shingle sets, represented as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fourleaf.llm.texts import (
    mix64,
    lengths_to_offsets,
    places,
    row_sums,
    run_start_mask,
    split_words,
    hash_words,
)

FINGERPRINT_COLUMNS = ("print_high", "print_low")


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the distinct `width`-word shingles of each ASCII-lowercased text, and their offsets.

    A text with fewer than `width` words yields a single shingle of all its words. A text with no words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words)
    positions = places(offsets)
    word_counts = np.diff(offsets)
    words_left = np.repeat(word_counts, word_counts) - positions
    shingles = hashes
    for shift in range(1, width):
        shingles = mix64(shingles) + np.roll(hashes, -shift) * (words_left > shift)
    is_valid = (words_left >= width) | (positions == 0)
    shingles = shingles[is_valid]
    offsets = lengths_to_offsets(row_sums(is_valid, offsets))
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_distinct = run_start_mask(shingles) | (positions[is_valid] == 0)
    return shingles[is_distinct], lengths_to_offsets(row_sums(is_distinct, offsets))


def compute_fingerprints(
    shingles: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Return a 128-bit fingerprint of each set, split across the two `FINGERPRINT_COLUMNS`."""
    halves = (
        row_sums(values, offsets, np.uint64).view(np.int64)
        for values in (shingles, mix64(shingles))
    )
    return dict(zip(FINGERPRINT_COLUMNS, halves))
