"""Co-occurrence counts: the keys shared by members of two DataFrames, such as claims linking people and places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.operators.joins import lookup_join
from fourleaf.workspace import materialize

MAX_FAN_OUT = 100


def _member_columns(df: DataFrame, key: str) -> list[str]:
    return [column for column in df.columns if column != key]


def _filter_by_min_keys(df: DataFrame, key: str, min_keys: int) -> DataFrame:
    """Keep the rows of members that have at least `min_keys` keys."""
    member_cols = _member_columns(df, key)
    return lookup_join(
        df,
        df.groupBy(*member_cols).count().filter(F.col("count") >= min_keys),
        member_cols,
        "semi",
    )


def _pairs_with_hot_key_pruning(
    left: DataFrame, right: DataFrame, key: str, hot_keys: DataFrame, min_count: int
) -> DataFrame:
    """Return one row per shared key for each pair that can reach `min_count`, without fully expanding hot keys.

    Such a pair either shares a non-hot key, or both members have at least `min_count` hot keys. Hot
    keys are then looked up only for these candidate pairs.
    """
    pair_cols = [*_member_columns(left, key), *_member_columns(right, key)]
    left = materialize(left)
    left_hot, right_hot = (
        materialize(lookup_join(df, hot_keys, key, "semi")) for df in (left, right)
    )
    non_hot_pairs = materialize(
        lookup_join(left, lookup_join(right, hot_keys, key, "anti"), key)
    )
    hot_candidates = lookup_join(
        _filter_by_min_keys(left_hot, key, min_count),
        _filter_by_min_keys(right_hot, key, min_count),
        key,
    )
    candidates = materialize(
        non_hot_pairs.unionByName(hot_candidates).select(*pair_cols).distinct()
    )
    candidates_with_left_keys = lookup_join(
        candidates, left_hot, _member_columns(left, key)
    )
    return non_hot_pairs.unionByName(
        lookup_join(candidates_with_left_keys, right_hot, right.columns, "semi")
    )


def _all_pairs_with_salting(
    left: DataFrame, right: DataFrame, key: str, hot_keys: DataFrame
) -> DataFrame:
    """Return one row per shared key for every pair. For hot keys, the right-side rows are distributed across tasks."""
    left = materialize(left)
    non_hot_pairs = lookup_join(left, lookup_join(right, hot_keys, key, "anti"), key)
    right_hot, left_hot = (
        materialize(lookup_join(df, hot_keys, key, "semi")) for df in (right, left)
    )
    return non_hot_pairs.unionByName(lookup_join(right_hot, left_hot, key))


def count_shared_keys(
    left: DataFrame,
    right: DataFrame,
    key: str,
    min_count: int = 1,
    max_fan_out: int = MAX_FAN_OUT,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return the `count` of shared keys for each (left, right) member pair that shares at least `min_count` keys.

    Both inputs must hold distinct rows of the key and member columns, which must be non-null if
    `min_count` exceeds 1. A key with more than `max_fan_out` right members is a hot key. Nearly all of
    its pairs share no other key, so they are pruned unless the caller requests every pair.
    """
    right = materialize(right)
    hot_keys = (
        right.groupBy(key).count().filter(F.col("count") > max_fan_out).select(key)
    )
    if hot_keys.isEmpty():
        pairs = lookup_join(left, right, key, keys_like=keys_like)
    elif min_count < 2:
        pairs = _all_pairs_with_salting(left, right, key, materialize(hot_keys))
    else:
        pairs = _pairs_with_hot_key_pruning(
            left, right, key, materialize(hot_keys), min_count
        )
    counts = pairs.groupBy(
        *_member_columns(left, key), *_member_columns(right, key)
    ).count()
    return counts.filter(F.col("count") >= min_count)
