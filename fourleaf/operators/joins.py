"""Skew-resistant joins that keep partitions balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from fourleaf.functions.vectors import constant
from fourleaf.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)

_SALT_COLUMN = "_salt"
_SALTS_PER_PARTITION = 8
_MAX_UNSAMPLED_BYTES = 64 << 20
_SAMPLE_FRACTION = 0.005
_MAX_LOOP_BROADCAST_BYTES = 512 << 10


def sample_keys(keys: DataFrame) -> DataFrame:
    """Sample enough rows to detect hot keys, returning small inputs whole.

    Sampling error affects partition balance, never correctness. A materialized sample can be reused across joins.
    """
    return (
        keys.sample(_SAMPLE_FRACTION, seed=0)
        if estimate_size_bytes(keys) > _MAX_UNSAMPLED_BYTES
        else keys
    )


def _compute_salt_counts(key_hashes: DataFrame) -> dict[int, int]:
    """Return the number of salts for each `key` that would fill more than half of an average shuffle partition."""
    num_partitions = get_shuffle_partitions(key_hashes)
    key_counts = sample_keys(key_hashes).groupBy("key").count()
    fill_ratios = key_counts.withColumn(
        "filled",
        F.col("count") * num_partitions / key_counts.agg(F.sum("count")).scalar(),
    )
    hot_keys = fill_ratios.filter("filled > 0.5").select(
        "key", F.ceil(F.col("filled") * _SALTS_PER_PARTITION)
    )
    return dict(hot_keys.take(2 * num_partitions))


def hot_key_condition(rows: DataFrame, key: str) -> Column | None:
    """Return a predicate for rows whose `key` is too frequent for one task, or None if there are no hot keys."""
    salt_counts = _compute_salt_counts(rows.select(F.xxhash64(key).alias("key")))
    return F.xxhash64(key).isin(*salt_counts) if salt_counts else None


class SaltedRows:
    """The potentially skewed side of a salted join.

    Each hot key is salted in proportion to its row count, and only the matching rows on the
    other side are replicated. `keys_like` is a cheaper DataFrame with the same key distribution, used to
    detect hot keys when `rows` is expensive to compute twice.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], keys_like: DataFrame | None = None
    ):
        # Cast the keys so that both sides produce the same hash, even if one uses a narrower type.
        key_hash = F.xxhash64(
            *(
                F.col(key).try_cast(rows.schema.toNullable()[key].dataType)
                for key in keys
            )
        )
        salt_counts = _compute_salt_counts(
            (rows if keys_like is None else keys_like).select(key_hash.alias("key"))
        )
        salt_count_map = F.map_from_arrays(
            constant(list(salt_counts), "array<bigint>"),
            constant(list(salt_counts.values()), "array<int>"),
        )
        self._salts = (
            F.when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(1)
            if salt_counts
            else None
        )
        self._rows, self._keys = rows, list(keys)

    def join(
        self, lookup_df: DataFrame, how: str = "inner", tasks: int | None = None
    ) -> DataFrame:
        """Join to a lookup table with few rows per key. `how` must be inner, left, semi or anti.

        `tasks` fixes the number of partitions, which Spark otherwise chooses based on input size.
        """
        rows, keys = self._rows, self._keys
        if self._salts is not None:
            # The partition id spreads even exact duplicates and, unlike a random salt, is stable across task retries.
            # One non-key column spreads the rows within a partition; hashing them all would defeat column pruning.
            non_key_cols = [
                field.name
                for field in rows.drop(*keys).schema
                if isinstance(field.dataType, AtomicType)
            ]
            rows = rows.withColumn(
                _SALT_COLUMN,
                F.pmod(F.hash(F.spark_partition_id(), *non_key_cols[:1]), self._salts),
            )
            lookup_df = lookup_df.withColumn(
                _SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._salts - 1))
            )
            keys = [*keys, _SALT_COLUMN]
        return (
            (rows.repartition(tasks, *keys) if tasks else rows)
            .join(lookup_df, keys, how)
            .drop(_SALT_COLUMN)
        )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, using a broadcast join if it fits, else a salted join."""
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), keys, how)
    return SaltedRows(rows, keys, keys_like).join(lookup_df, how)


def iterative_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Variant of `lookup_join` for a lookup table that changes in every iteration of a loop.

    Broadcasts pass through the driver and accumulate across iterations, so only very small tables are broadcast.
    """
    if (
        fits_broadcast(lookup_df)
        and estimate_size_bytes(lookup_df) <= _MAX_LOOP_BROADCAST_BYTES
    ):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return SaltedRows(rows, keys, keys_like).join(lookup_df.hint("merge"), how)


def substring_join(
    rows: DataFrame,
    text_col: str,
    terms: DataFrame,
    term_col: str,
    prefix_length: int = 4,
) -> DataFrame:
    """Join each row to every term that is a substring of its `text_col`.

    To avoid a cross join, terms are keyed by prefix and joined to the character n-grams of the
    text. Each candidate match is then verified against the full term.
    """
    keyed_terms = terms.withColumn("_stem", F.substring(term_col, 1, prefix_length))
    lengths = keyed_terms.agg(F.collect_set(F.length("_stem"))).first()[0]
    # A lookahead is zero-width, so it captures the overlapping n-grams at every position.
    ngrams = (
        F.regexp_extract_all(text_col, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        for length in lengths or [prefix_length]
    )
    distinct_ngrams = F.array_distinct(F.concat(*ngrams))
    candidates = lookup_join(
        rows.withColumn("_stem", F.explode(distinct_ngrams)), keyed_terms, "_stem"
    )
    return candidates.filter(F.contains(text_col, term_col)).drop("_stem")
