"""Dense arithmetic on array columns, using NumPy on one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VALUES_PER_CHUNK = 1 << 22


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix with one row per array."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy().astype(np.float64).reshape(len(arrays), -1)


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of `batch_size` rows. The last table includes the remainder, to avoid a small batch."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= 2 * batch_size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, batch_size)
            buffer = table.slice(batch_size).to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def sum_over_batches(
    df: DataFrame,
    array_col: Column,
    batch_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `batch_fn(matrix)` over all batches. Spark merges the partial sums, so only one array of `shape` is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(to_matrix(batch[0])) for batch in batches if batch.num_rows),
            np.zeros(shape),
        )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums_df = df.select(array_col.alias("arrays")).mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    totals = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        totals["value"].to_numpy().reshape(shape)
        if totals.num_rows
        else np.zeros(shape)
    )


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    tasks: int,
) -> np.ndarray:
    """Sum the long vectors that `partition_fn` returns for each of the `tasks` partitions, in partition order.

    The vectors are split into chunks that are summed in parallel, so no task receives more than a few megabytes.
    """

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches)
        offsets = np.int32(
            [*range(0, len(vector), max(_VALUES_PER_CHUNK // tasks, 1)), len(vector)]
        )
        yield pa.record_batch(
            {
                "start": offsets[:-1],
                "values": pa.ListArray.from_arrays(offsets, np.float64(vector)),
            }
        )

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        total = to_matrix(chunks.sort_by("task")["values"]).sum(axis=0)
        return pa.table({"start": chunks["start"][:1], "values": [total]})

    schema = "start int, values array<double>"
    chunks_df = df.mapInArrow(compute_chunks, schema).withColumn(
        "task", F.spark_partition_id()
    )
    totals = (
        chunks_df.groupBy("start")
        .applyInArrow(sum_chunks, schema)
        .toArrow()
        .sort_by("start")
    )
    return totals["values"].combine_chunks().flatten().to_numpy()
