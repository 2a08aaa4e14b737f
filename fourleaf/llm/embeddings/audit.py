"""Estimate an index's recall of near-duplicate pairs, even when such pairs are rare in the table.

Sampled probes are compared with all vectors by brute force. Since a probe may have no neighbors, some also get a
synthetic neighbor right at the similarity threshold, the hardest case to find. Synthetic neighbors go through the
index like any other vector, but never produce edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.llm.embeddings.vectors import (
    by_length,
    to_unit_vectors,
    perturb_to_cosine,
)
from fourleaf.sources.tables import create_small_table
from fourleaf.workspace import materialize

NUM_SYNTHETIC_NEIGHBORS = 512

_BATCH_ROWS = 256


def generate_synthetic_neighbors(
    spark: SparkSession, probes: pa.Table, threshold: float
) -> DataFrame:
    """Generate synthetic neighbors for the first probes, with zero `copies` and the bitwise complement of `node`."""
    rows = (
        (~node, id_, 0, neighbor)
        for group in by_length(probes[:NUM_SYNTHETIC_NEIGHBORS]).values()
        for node, id_, neighbor in zip(
            group["node"].to_pylist(),
            group["id"].to_pylist(),
            perturb_to_cosine(to_unit_vectors(group["vector"]), threshold, seed=1),
        )
    )
    return create_small_table(
        spark, rows, "node bigint, id bigint, copies bigint, vector array<float>"
    )


def count_exact_neighbors(
    distinct_df: DataFrame, probes: pa.Table, threshold: float
) -> DataFrame:
    """Return each probe's `node` and its exact neighbor count as `wanted`, omitting probes with no neighbors."""
    probes_by_dim = {
        dim: (group["node"].to_numpy(), to_unit_vectors(group["vector"]))
        for dim, group in by_length(probes).items()
    }
    broadcast_probes = distinct_df.sparkSession.sparkContext.broadcast(probes_by_dim)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows_by_dim in map(by_length, batches):
            for dim in rows_by_dim.keys() & broadcast_probes.value.keys():
                (nodes, probe_vectors), unit_vectors = broadcast_probes.value[
                    dim
                ], to_unit_vectors(rows_by_dim[dim]["vector"])
                blocks = np.array_split(
                    unit_vectors, len(unit_vectors) // _BATCH_ROWS + 1
                )
                match_counts = sum(
                    (block @ probe_vectors.T >= threshold).sum(axis=0)
                    for block in blocks
                )
                yield pa.record_batch({"node": nodes, "close": match_counts}).filter(
                    match_counts > 0
                )

    partial_counts_df = distinct_df.select("vector").mapInArrow(
        count_partition, "node bigint, close bigint"
    )
    return materialize(
        partial_counts_df.groupBy("node")
        .agg(F.expr("sum(close) - 1 AS wanted"))
        .filter("wanted > 0")
    )


def audited_recall(tallies: DataFrame, truth: DataFrame, n_probes: int) -> float:
    """Return the lower of the recall on synthetic neighbors and the mean per-probe recall on real neighbors.

    The index has no false positives, so a vector's neighbor count is enough to tell how many were missed.
    """
    found_df = tallies.groupBy("node").agg(F.sum("partners").alias("found"))
    (real_recall,) = (
        truth.join(found_df, "node", "left")
        .selectExpr("avg(least(ifnull(found, 0) / wanted, 1))")
        .first()
    )
    synthetic_recall = tallies.filter("node < 0").count() / min(
        n_probes, NUM_SYNTHETIC_NEIGHBORS
    )
    return (
        synthetic_recall if real_recall is None else min(synthetic_recall, real_recall)
    )
