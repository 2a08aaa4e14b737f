"""Normalize lines into deduplication keys by trimming ASCII whitespace and lowercasing A-Z."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fourleaf.llm.texts import offsets_to_row_indices, places, run_start_mask


class LineKeys(NamedTuple):
    """One entry per text and distinct key: the text's `row`, the `key`, its `hash` and its line numbers (`lines`)."""

    row: np.ndarray
    key: pa.Array
    hash: np.ndarray
    lines: pa.Array


def extract_line_keys(texts: pa.Array, min_chars: int) -> LineKeys:
    """Return the line keys with at least `min_chars` code points, ordered by row. Line numbers are zero-based."""
    split_lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = pc.ascii_trim_whitespace(split_lines.values)
    offsets = split_lines.offsets.to_numpy()
    is_long = pc.utf8_length(keys).to_numpy() >= min_chars
    row_idx = offsets_to_row_indices(offsets)[is_long]
    line_numbers = places(offsets)[is_long]
    encoded = pc.dictionary_encode(keys.filter(is_long))
    unique_keys = encoded.dictionary.cast(pa.binary())
    key_idx = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_keys.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    group_ids = row_idx * len(unique_keys) + key_idx
    order = np.argsort(group_ids, kind="stable")
    group_offsets = np.append(
        np.flatnonzero(run_start_mask(group_ids[order])), len(order)
    ).astype(np.int32)
    first_idx = order[group_offsets[:-1]]
    lines = pa.ListArray.from_arrays(
        group_offsets, line_numbers[order].astype(np.int32)
    )
    return LineKeys(
        row_idx[first_idx],
        unique_keys.take(key_idx[first_idx]),
        hashes.view(np.int64)[key_idx[first_idx]],
        lines,
    )
