"""Route queries to index shards. Each shard replica is shuffled once, regardless of how many queries it serves."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourleaf.operators.retrieval import MATCH_SCHEMA
from fourleaf.operators.sizing import get_shuffle_partitions

QUERIES_PER_BLOCK = 2_000
ITEMS_PER_SHARD = 200_000

# Takes a shard's data and returns a function that maps a batch of queries to their matches.
ShardSearcher = Callable[[pa.Table], Callable[[pa.RecordBatch], pa.RecordBatch]]


def shard_replica_count(
    shard_queries: Column, total_queries: Column, tasks: int
) -> Column:
    """Return how many replicas share a shard's queries. Extra replicas across all shards total fewer than `tasks`."""
    return F.greatest(
        F.ceil(
            shard_queries / F.greatest(total_queries / tasks, F.lit(QUERIES_PER_BLOCK))
        ),
        F.lit(1),
    )


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Split sorted batches by shard, replica and row type (data or query), up to `QUERIES_PER_BLOCK` rows each."""
    for batch in batches:
        keys = np.column_stack(
            [batch["shard"], batch["copy"], np.asarray(batch["visit"].is_valid())]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise(
            sorted({*boundaries, *range(0, len(batch), QUERIES_PER_BLOCK), len(batch)})
        ):
            payload_column = "visit" if keys[start, -1] else "content"
            yield tuple(keys[start]), pa.RecordBatch.from_struct_array(
                batch[payload_column][start:end]
            )


def search_shards(
    shard_data: DataFrame, queries: DataFrame, searcher: ShardSearcher
) -> DataFrame:
    """Return the matches for all queries. Both inputs need `shard` and `copies`, that shard's replica count.

    Each task loads one shard at a time and streams its queries in batches.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_key = search_batch = None
        for (*replica_key, is_query), group in groupby(
            _iter_shard_batches(batches), itemgetter(0)
        ):
            blocks = map(itemgetter(1), group)
            if not is_query:
                loaded_key = replica_key
                search_batch = searcher(pa.Table.from_batches(blocks))
            elif replica_key == loaded_key:
                yield from map(search_batch, blocks)

    def pack_rows(df: DataFrame, payload_column: str, replica_expr: str) -> DataFrame:
        payload = F.struct(*df.drop("shard", "copies").columns)
        return df.select(
            "shard", F.expr(replica_expr).alias("copy"), payload.alias(payload_column)
        )

    combined = pack_rows(
        shard_data, "content", "explode(sequence(0, copies - 1))"
    ).unionByName(
        pack_rows(queries, "visit", "pmod(xxhash64(query), copies)"),
        allowMissingColumns=True,
    )
    partitioned = combined.repartition(
        get_shuffle_partitions(combined), "shard", "copy"
    )
    return partitioned.sortWithinPartitions(
        "shard", "copy", F.col("visit").isNotNull()
    ).mapInArrow(search_partition, MATCH_SCHEMA)
