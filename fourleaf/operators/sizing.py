"""Size checks for choosing an execution strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

TINY_TABLE_CONF_KEY = "spark.fourleaf.tinyTableBytes"

_DEFAULT_TINY_TABLE_BYTES = 128 << 10
_BYTES_PER_CORE = 8 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for stored tables but far too high after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_tiny_table_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(TINY_TABLE_CONF_KEY, str(_DEFAULT_TINY_TABLE_BYTES))
    )


def is_tiny(df: DataFrame) -> bool:
    """Return whether the table is so small that task overhead would outweigh any gain from parallelism."""
    return estimate_size_bytes(df) <= _get_tiny_table_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Use `lookup_join` instead if join keys may be skewed."""
    return F.broadcast(df) if fits_broadcast(df) else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return df.sparkSession._jconf.numShufflePartitions()


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input with too few splits to use every core. Large and tiny inputs are returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if is_tiny(df) or estimate_size_bytes(df) >= cores * _BYTES_PER_CORE:
        return df
    return df.repartition(cores, *keys)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as a list of model names. Raise `ValueError` if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"At most {limit} {description} are supported.")
    return rows
