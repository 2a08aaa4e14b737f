"""Partition sets into neighborhoods that no link can cross. These form the top level of the signature trees.

Bitmaps OR-combined over a whole corpus would saturate and prune nothing, so this level uses the pigeonhole
principle instead. The hash space is split into 2^level buckets, and a set's exact contents in one bucket form a
blocking key. Sets that differ in d shingles differ in at most d buckets, so they share spare + 1 keys among the
d + 1 + spare fullest buckets of each. Each set can therefore drop its `spare` most frequent keys, which filters out
common boilerplate, and still share a key with every similar set. Sets connected by keys form a neighborhood.
Based on Deng et al., "An efficient partition based method for exact set similarity joins", 2015.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fourleaf.llm.linking import smallest_reachable
from fourleaf.llm.texts import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    places,
    row_sums,
    run_start_mask,
)

_PARTS_PER_DIFFERENCE = 4
_LEVEL_BITS = 6
_UNKNOWN_COUNT = np.iinfo(np.int64).max


def _size_level(larger_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the level at which two sets' keys are compared, which depends on the size of the larger set."""
    numerator, denominator = threshold.as_integer_ratio()
    max_differences = (
        2 * (denominator - numerator) * larger_size // (denominator + numerator)
    )
    num_buckets = 1 << np.arange(62)
    return (num_buckets - num_buckets // _PARTS_PER_DIFFERENCE).searchsorted(
        max_differences + 1
    )


def _keys_at_level(
    shingles: np.ndarray, sizes: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's blocking keys at its given level, and each key's set index. A key's low bits store the level."""
    bucket_offsets = lengths_to_offsets(1 << levels)
    shingle_buckets = (shingles >> 1).view(np.int64) >> np.repeat(63 - levels, sizes)
    bucket_sizes = np.bincount(
        np.repeat(bucket_offsets[:-1], sizes) + shingle_buckets,
        minlength=bucket_offsets[-1],
    )
    bucket_hashes = row_sums(shingles, lengths_to_offsets(bucket_sizes), np.uint64)

    set_indices = offsets_to_row_indices(bucket_offsets)
    positions = places(bucket_offsets)
    max_differences = (
        (threshold.denominator - threshold.numerator) * sizes // threshold.numerator
    )
    num_keys = max_differences + 1 + (1 << levels) // _PARTS_PER_DIFFERENCE
    selected = np.argsort(
        set_indices * (len(shingles) + 1) - bucket_sizes, kind="stable"
    )[positions < num_keys[set_indices]]
    keys = mix64(
        bucket_hashes[selected] + mix64(positions[selected].astype(np.uint64) + 1)
    ).view(np.int64)
    return keys << _LEVEL_BITS | levels[set_indices[selected]], set_indices[selected]


def compute_blocking_keys(
    shingles: np.ndarray, offsets: np.ndarray, mask: np.ndarray, threshold: Fraction
) -> pa.Array:
    """Compute the blocking keys of each set selected by `mask`, at every level where it could match a similar set."""
    sizes = np.diff(offsets)
    keys = []
    set_indices = []
    min_levels = _size_level(sizes, threshold)
    max_levels = _size_level(
        sizes * threshold.denominator // threshold.numerator, threshold
    )
    for level_offset in range((max_levels - min_levels).max() + 1):
        is_active = mask & (sizes > 0) & (min_levels + level_offset <= max_levels)
        rows = np.flatnonzero(is_active)
        level_keys, local_indices = _keys_at_level(
            shingles[np.repeat(is_active, sizes)],
            sizes[rows],
            min_levels[rows] + level_offset,
            threshold,
        )
        keys.append(level_keys)
        set_indices.append(rows[local_indices])
    keys = np.concatenate(keys)
    set_indices = np.concatenate(set_indices)
    key_offsets = lengths_to_offsets(
        np.bincount(set_indices, minlength=len(sizes))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        key_offsets, keys[np.argsort(set_indices, kind="stable")]
    )


def _iter_shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield rows whose key is shared by several nodes, with the node count (`holders`) and an `anchor` to link to.

    The input must be sorted by key and node. A key at a batch boundary may continue in other batches and tasks, where
    it is also at a boundary, so all its rows consistently get `_UNKNOWN_COUNT` and use the key itself as the anchor.
    """
    for batch in filter(len, batches):
        keys = batch["key"].to_numpy()
        nodes = batch["node"].to_numpy()
        is_distinct = run_start_mask(keys) | run_start_mask(nodes)
        keys = keys[is_distinct]
        nodes = nodes[is_distinct]
        run_ids = np.cumsum(is_run_start := run_start_mask(keys)) - 1
        node_counts = np.bincount(run_ids)
        anchors = nodes[is_run_start]
        node_counts[[0, -1]], anchors[[0, -1]] = _UNKNOWN_COUNT, keys[[0, -1]]
        postings = pa.record_batch(
            {
                "key": keys,
                "node": nodes,
                "holders": node_counts[run_ids],
                "anchor": anchors[run_ids],
            }
        )
        yield postings.filter(node_counts[run_ids] > 1)


def assign_neighborhoods(keyed_df: DataFrame) -> DataFrame:
    """Return the `neighborhood` of each node that may have a link, given sets as `node` and `keys` columns.

    Postings are range-partitioned by key and node, so a hot key is spread over multiple tasks.
    """
    postings_df = keyed_df.select(F.explode("keys").alias("key"), "node")
    sorted_df = postings_df.repartitionByRange("key", "node").sortWithinPartitions(
        "key", "node"
    )
    shared_keys_df = sorted_df.mapInArrow(
        _iter_shared_keys, "key bigint, node bigint, holders bigint, anchor bigint"
    )
    with_bucket_count_df = shared_keys_df.withColumn(
        "parts", F.expr(f"shiftleft(1L, int(key & {(1 << _LEVEL_BITS) - 1}))")
    )
    frequency_window = Window.partitionBy("node", "parts").orderBy(
        F.desc("holders"), "key"
    )
    ranked_df = with_bucket_count_df.withColumn(
        "rank", F.dense_rank().over(frequency_window)
    )
    selective_keys_df = ranked_df.filter(f"rank > parts div {_PARTS_PER_DIFFERENCE}")
    return smallest_reachable(
        selective_keys_df.select("node", "anchor")
    ).withColumnRenamed("component", "neighborhood")
