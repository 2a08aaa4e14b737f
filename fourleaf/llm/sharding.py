"""Size-balanced sharding by sample-based range partitioning, using only DataFrame functions.

Rows are ordered by a key. Quantiles of a size-weighted sample split this order into ranges, whose exact sizes
are then computed over all rows. A range is oversized if it is too large for one task or would push its shard
too far from the target size. Oversized ranges are resampled and split until none remain, and consecutive ranges
are grouped into shards. Only boundaries and per-range statistics are collected, and the rows are shuffled once.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from fourleaf.functions.vectors import constant
from fourleaf.llm.frames import temp_column_name
from fourleaf.operators.sizing import collect_at_most, get_shuffle_partitions
from fourleaf.workspace import materialize, scratch

ROW_OVERHEAD_BYTES = 16

_SAMPLES_PER_RANGE = 1024
_RANGES_PER_SHARE = 4
_MAX_SPLITS_PER_RANGE = 64
_FIRST_TIE, _LAST_TIE = -(1 << 63), (1 << 63) - 1

# (key, tiebreaker), where the tiebreaker is a hash of the row ID that orders rows with equal keys.
SortKey = tuple[Any, int]


class _KeyRange(NamedTuple):
    number: int
    rows: int
    size: int
    largest_row: int
    first: SortKey
    last: SortKey


def stored_size(text_col: str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 if null) plus the per-row overhead."""
    return (
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
        + ROW_OVERHEAD_BYTES
    )


def _find_range_index(
    sort_key: Column, boundaries: list[SortKey], sort_key_type: DataType
) -> Column:
    """Count the boundaries less than or equal to `sort_key` using binary search."""
    boundaries_json = json.dumps([{"key": key, "tie": tie} for key, tie in boundaries])
    bounds = F.from_json(F.lit(boundaries_json), ArrayType(sort_key_type))
    steps = constant(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: acc
        + F.when(F.get(bounds, acc + step - 1) <= sort_key, step).otherwise(0),
    )


def _collect_range_stats(
    ranged_df: DataFrame, boundaries: list[SortKey]
) -> list[_KeyRange]:
    stats_df = ranged_df.groupBy("range").agg(
        F.count("*"), F.sum("size"), F.max("size"), F.min("place"), F.max("place")
    )
    return sorted(
        _KeyRange(*row)
        for row in collect_at_most(stats_df, len(boundaries) + 1, "ranges")
    )


def _find_oversized_ranges(
    ranges: list[_KeyRange], num_shards: int, tasks: int, tolerance: float
) -> dict[_KeyRange, int]:
    """Map each range that needs splitting to its number of subranges."""
    total_size = sum(r.size for r in ranges)
    max_row_size = max((r.largest_row for r in ranges), default=0)
    target_shard_size = total_size / num_shards
    max_range_size = total_size / max(num_shards, tasks)
    oversized, cumulative_size = {}, 0
    for key_range in ranges:
        # How far the range extends past the nearest ideal shard boundary, on the shorter side.
        overhang = key_range.size / 2 - abs(
            math.remainder(cumulative_size + key_range.size / 2, target_shard_size)
        )
        cumulative_size += key_range.size
        # Splitting rows with equal keys only helps if their total size exceeds the largest row, which is indivisible.
        is_single_key = key_range.first[0] == key_range.last[0]
        is_splittable = not is_single_key or (
            key_range.first != key_range.last and key_range.size > max_row_size
        )
        if is_splittable and overhang > tolerance * target_shard_size / 2:
            oversized[key_range] = _MAX_SPLITS_PER_RANGE
        elif is_splittable and key_range.size > max_range_size:
            oversized[key_range] = min(
                _MAX_SPLITS_PER_RANGE,
                math.ceil(_RANGES_PER_SHARE * key_range.size / max_range_size),
            )
    return oversized


def _sample_split_points(
    ranged_df: DataFrame, oversized: dict[_KeyRange, int], seed: int
) -> dict[int, list[SortKey]]:
    """Choose split points for each oversized range from the quantiles of a size-weighted sample of its rows."""
    split_counts, spacing = ([0] * (max(oversized).number + 1) for _ in range(2))
    for key_range, num_splits in oversized.items():
        split_counts[key_range.number], spacing[key_range.number] = (
            num_splits,
            key_range.size / _SAMPLES_PER_RANGE,
        )
    sampling_cols = {
        "parts": F.get(constant(split_counts, "array<int>"), F.col("range")),
        "spacing": F.get(constant(spacing, "array<double>"), F.col("range")),
    }
    # Each row is sampled with probability size / spacing and weighted as max(size, spacing) bytes.
    uniform_expr = f"(xxhash64(place, {seed}) / pow(2, 64) + 0.5)"
    sampled_df = ranged_df.withColumns(sampling_cols).filter(
        f"parts > 0 AND {uniform_expr} * spacing < size"
    )
    weighted_df = sampled_df.groupBy("range", "parts", "place").agg(
        F.expr("sum(ceil(greatest(size, spacing))) AS weight")
    )
    range_window = Window.partitionBy("range")
    cum_weight = F.sum("weight").over(range_window.orderBy("place"))
    total_weight = F.sum("weight").over(range_window)
    quantiles_crossed = F.floor(cum_weight / total_weight * F.col("parts")) - F.floor(
        (cum_weight - F.col("weight")) / total_weight * F.col("parts")
    )
    split_points_df = weighted_df.select(
        "range", cum_weight, "place", quantiles_crossed.alias("quantiles")
    ).filter("quantiles > 0")

    single_key_ranges = {
        key_range.number
        for key_range in oversized
        if key_range.first[0] == key_range.last[0]
    }
    split_points = defaultdict(list)
    for range_idx, _, (key, tie), num_quantiles in sorted(
        collect_at_most(split_points_df, sum(split_counts), "splitters")
    ):
        start, end = (
            (tie, min(tie + 1, _LAST_TIE))
            if range_idx in single_key_ranges
            else (_FIRST_TIE, _LAST_TIE)
        )
        # A value that spans several quantiles is a heavy hitter, so isolate it in its own range.
        split_points[range_idx] += (
            [(key, start), (key, end)] if num_quantiles > 1 else [(key, start)]
        )
    return split_points


def _merged(
    boundaries: list[SortKey], split_points: dict[int, list[SortKey]]
) -> list[SortKey]:
    """Merge new split points into the boundaries, preserving Spark's key order.

    A key selected twice also gets an upper boundary, which isolates it in its own range.
    """
    ties_by_key = defaultdict(list)
    for range_idx in range(len(boundaries) + 1):
        for key, tie in (
            split_points.get(range_idx, []) + boundaries[range_idx : range_idx + 1]
        ):
            ties_by_key[key].append(
                _LAST_TIE if tie == _FIRST_TIE and ties_by_key[key] else tie
            )
    return [(key, tie) for key in ties_by_key for tie in sorted(set(ties_by_key[key]))]


def _fit_ranges(
    sizes_df: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[SortKey], list[_KeyRange]]:
    boundaries = []
    with scratch(sizes_df.sparkSession):
        sizes_df = materialize(sizes_df)
        for iteration in count():
            range_idx = _find_range_index(
                F.col("place"), boundaries, sizes_df.schema["place"].dataType
            )
            ranged_df = sizes_df.withColumn("range", range_idx)
            ranges = _collect_range_stats(ranged_df, boundaries)
            if not (
                oversized := _find_oversized_ranges(
                    ranges, num_shards, get_shuffle_partitions(sizes_df), tolerance
                )
            ):
                break
            boundaries = _merged(
                boundaries, _sample_split_points(ranged_df, oversized, iteration)
            )
    return boundaries, ranges


def assign_shards(
    df: DataFrame,
    key: Column,
    size: Column,
    num_shards: int,
    id_col: str = "doc_id",
    tolerance: float = 0.01,
) -> DataFrame:
    """Add `shard` and `slot` (the row's gapless position in its shard), both zero-based and ordered by `key`.

    The key must be an integer or a string. Null keys sort first, and a size that is null or below 1 counts as 1.
    Each shard's size is within `tolerance` times the mean, or the largest row's size if greater, of the mean.
    Rows with equal keys, including duplicate rows, stay in the same shard unless that would violate this bound.
    With fewer rows than shards, some shards are empty. Empty input produces empty output.
    `df` is evaluated twice, so it must be deterministic.
    """
    sort_key = F.struct(key.alias("key"), F.xxhash64(id_col).alias("tie"))
    sizes_df = df.select(
        sort_key.alias("place"), F.greatest(size.cast("bigint"), F.lit(1)).alias("size")
    )
    boundaries, ranges = _fit_ranges(sizes_df, num_shards, tolerance)
    max_row_size = max((key_range.largest_row for key_range in ranges), default=0)
    if any(
        key_range.first == key_range.last and key_range.size > max_row_size
        for key_range in ranges
    ):
        # Rows with identical sort keys cannot be split, so materialize all rows with a unique ID as the tiebreaker.
        row_id_col = temp_column_name("row")
        indexed_df = materialize(
            df.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        return assign_shards(
            indexed_df, key, size, num_shards, row_id_col, tolerance
        ).drop(row_id_col)

    shard_by_range, slot_offsets = ([0] * (len(boundaries) + 1) for _ in range(2))
    total_size = sum(r.size for r in ranges)
    cumulative_size = 0
    shard_row_counts = Counter()
    for key_range in ranges:
        shard = (2 * cumulative_size + key_range.size) * num_shards // (2 * total_size)
        shard_by_range[key_range.number], slot_offsets[key_range.number] = (
            shard,
            shard_row_counts[shard],
        )
        cumulative_size += key_range.size
        shard_row_counts[shard] += key_range.rows

    range_col = temp_column_name("range")
    ranged_df = df.withColumn(
        range_col,
        _find_range_index(sort_key, boundaries, sizes_df.schema["place"].dataType),
    )
    position = F.row_number().over(Window.partitionBy(range_col).orderBy(sort_key)) - 1
    shard = constant(shard_by_range, "array<int>")[F.col(range_col)]
    slot = constant(slot_offsets, "array<bigint>")[F.col(range_col)] + position
    return ranged_df.withColumns({"shard": shard, "slot": slot}).drop(range_col)


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> None:
    """Write documents as Parquet to new `path`/shard=N partitions, sorted so that identical texts are adjacent."""
    sharded_df = assign_shards(
        docs, F.xxhash64(text_col), stored_size(text_col), num_shards, id_col
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
