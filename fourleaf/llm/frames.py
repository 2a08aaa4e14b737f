"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_IDS = 2_000_000

Built = TypeVar("Built")


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name with a random suffix to avoid collisions with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:8]}"


def sanitize_text(text_col: str) -> Column:
    """Return the text column with nulls replaced by the empty string and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside an array function, Spark would evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to `max_rows` rows by hashing `key_cols`, so the result does not depend on the file layout.

    Filtering first bounds the number of rows that the limit collects, regardless of the partition count.
    """
    key_hash = F.xxhash64(*key_cols)
    return (
        df.filter(F.pmod(key_hash, F.lit(max(df.count(), 1))) < 2 * max_rows)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Return a getter that calls `factory` on first use in each Python worker and caches the result for later tasks.

    The cache lives in the worker's own copy of a broadcast variable, so it is freed when the worker runs a task
    that does not use that broadcast.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
