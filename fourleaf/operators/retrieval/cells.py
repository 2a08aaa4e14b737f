"""Nearest-neighbour search with an inverted file (IVF) index: items are clustered into cells, and a query probes a subset.

Approximate search probes the nearest cells. Exact search uses branch and bound: all items in a cell lie within its
angular radius of the centroid, which bounds their cosine similarity to any query. The nearest cells provide k initial
matches, and the query then probes only the cells whose upper bound reaches the k-th score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.functions.vectors import constant
from fourleaf.operators.joins import lookup_join
from fourleaf.operators.ordering import top_k
from fourleaf.operators.retrieval import (
    SCORE_TOLERANCE,
    top_k_matches,
    with_score_threshold,
)
from fourleaf.operators.retrieval.cosine import (
    ITEM_COLUMNS,
    QUERY_COLUMNS,
    TopKAccumulator,
    brute_force_search,
    normalize_vectors,
)
from fourleaf.operators.retrieval.shards import (
    ITEMS_PER_SHARD,
    QUERIES_PER_BLOCK,
    search_shards,
    shard_replica_count,
)
from fourleaf.operators.sizing import get_shuffle_partitions
from fourleaf.operators.splits import SEED, uniform_draw
from fourleaf.workspace import materialize

TARGET_RECALL = 0.99
RECALL_SAMPLE_QUERIES = 32
TRAINING_ITEMS_PER_CELL = 256

_KMEANS_TOLERANCE = 0.01
_VECTORS_PER_BATCH = 256
# Upper bound on the rounding error of an angle computed from its cosine.
_ANGLE_TOLERANCE = 1e-6

# Maps a batch of queries to a boolean mask of the cells to probe, with one row per query.
CellSelector = Callable[[pa.RecordBatch], np.ndarray]


def _fit_centroids(
    items: DataFrame, num_items: int, training_items_per_cell: int, seed: int
) -> np.ndarray:
    num_cells = math.isqrt(num_items) + 1
    sample = items.filter(
        uniform_draw("item", seed, "cells")
        < num_cells * training_items_per_cell / num_items
    )
    vectors = sample.select(array_to_vector("vector").alias("raw"))
    unit_vectors = Normalizer(inputCol="raw", outputCol="features").transform(vectors)
    # Unlike the block solver, the row solver handles fewer distinct vectors than cells.
    kmeans = KMeans(
        k=num_cells, tol=_KMEANS_TOLERANCE, initMode="random", solver="row", seed=seed
    )
    return np.array(kmeans.fit(materialize(unit_vectors.drop("raw"))).clusterCenters())


def _centroid_distance_keys(batch: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
    """Return a (vectors, cells) matrix of sort keys that increase with the distance to the centroid."""
    return (centroids**2).sum(axis=1) / 2 - normalize_vectors(batch) @ centroids.T


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _VECTORS_PER_BATCH)
        for batch in batches
        for offset in range(0, len(batch), _VECTORS_PER_BATCH)
    )


def _centroid_angles(batch: pa.RecordBatch, centroids: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(centroids, axis=1).clip(min=np.finfo(float).tiny)
    return np.arccos((normalize_vectors(batch) @ centroids.T / norms).clip(-1, 1))


def _kinds(queries: pa.RecordBatch) -> np.ndarray:
    return np.asarray(queries["restricted"]).astype(int)


def _count_items_in_nearer_cells(
    queries: pa.RecordBatch, centroids: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """For each query and cell, count the items in all nearer cells that the query is allowed to match."""
    probe_order = _centroid_distance_keys(queries, centroids).argsort(axis=1)
    ordered_sizes = np.take_along_axis(sizes[_kinds(queries)], probe_order, axis=1)
    nearer_counts = np.empty_like(ordered_sizes)
    np.put_along_axis(
        nearer_counts, probe_order, ordered_sizes.cumsum(axis=1) - ordered_sizes, axis=1
    )
    return nearer_counts


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = keys.argsort(kind="stable")
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, group_starts[1:]))


def _make_cell_searcher(
    shard: pa.Table, k: int
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    items_by_cell = {
        cell: shard.take(rows)
        for cell, rows in _group_indices_by_key(np.asarray(shard["cell"]))
    }

    def search_batch(queries: pa.RecordBatch) -> pa.RecordBatch:
        accumulator = TopKAccumulator(queries, k)
        query_indices = np.asarray(pc.list_parent_indices(queries["cells"]))
        for cell, probe_indices in _group_indices_by_key(
            np.asarray(queries["cells"].flatten())
        ):
            if cell in items_by_cell:
                accumulator.compare(items_by_cell[cell], query_indices[probe_indices])
        return accumulator.findings()

    return search_batch


def _route_queries_to_shards(
    queries: DataFrame,
    select_cells: CellSelector,
    sizes: np.ndarray,
    items_per_shard: int,
) -> DataFrame:
    """Return one row per query and `shard`, with the selected `cells` that have items in that shard."""
    cell_ends = sizes[0].cumsum()
    first_shards = (cell_ends - sizes[0]) // items_per_shard
    last_shards = (cell_ends - 1) // items_per_shard
    shard_ranges = [
        np.arange(first, last + 1) for first, last in zip(first_shards, last_shards)
    ]
    shard_ids = np.concatenate(shard_ranges)
    cell_ids = np.repeat(np.arange(len(shard_ranges)), list(map(len, shard_ranges)))

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            rows, cols = np.nonzero(
                (select_cells(batch) & (sizes[_kinds(batch)] > 0))[:, cell_ids]
            )
            group_starts = np.flatnonzero(
                np.diff(rows, prepend=-1) | np.diff(shard_ids[cols], prepend=-1)
            )
            routed_batch = batch.take(rows[group_starts]).append_column(
                "shard", shard_ids[cols[group_starts]]
            )
            yield routed_batch.append_column(
                "cells",
                pa.ListArray.from_arrays(
                    np.append(group_starts, len(rows)), cell_ids[cols]
                ),
            )

    schema = queries.selectExpr("*", "0L AS shard", "array(0L, NULL) AS cells").schema
    return queries.mapInArrow(route_batches, schema)


@dataclass(frozen=True)
class IvfIndex:
    """An IVF index of `items` with their assigned `cell`, and each cell's centroid, size and angular radius.

    `sizes` and `radii` have two rows: one for all items and one for eligible items. Cells are packed
    in order into shards of about `items_per_shard` items, and a large cell spans several shards.
    """

    items: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    items_per_shard: int = ITEMS_PER_SHARD

    @classmethod
    def build(
        cls,
        items: DataFrame,
        training_items_per_cell: int = TRAINING_ITEMS_PER_CELL,
        seed: int = SEED,
        items_per_shard: int = ITEMS_PER_SHARD,
    ) -> IvfIndex:
        """Fit about sqrt(n) centroids by k-means on a sample, and assign every item to its nearest cell."""
        items = items.select(*ITEM_COLUMNS)
        num_items = items.count()
        template_df = items.selectExpr("*", "0L AS cell", "0D AS angle")
        if not num_items:
            return cls(template_df, np.empty((0, 0)), *np.empty((2, 2, 0)))
        centroids = _fit_centroids(items, num_items, training_items_per_cell, seed)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                cell_ids = _centroid_distance_keys(batch, centroids).argmin(axis=1)
                angles = _centroid_angles(batch, centroids[cell_ids]).diagonal()
                yield batch.append_column("cell", cell_ids).append_column(
                    "angle", angles + _ANGLE_TOLERANCE
                )

        assigned_items = materialize(items.mapInArrow(assign_cells, template_df.schema))
        agg_exprs = (
            "count(*)",
            "count_if(eligible)",
            "max(angle)",
            "max(IF(eligible, angle, 0))",
        )
        cell_stats = np.zeros((len(agg_exprs), len(centroids)))
        for cell, *agg_values in (
            assigned_items.groupBy("cell")
            .agg(*map(F.expr, agg_exprs))
            .take(len(centroids))
        ):
            cell_stats[:, cell] = agg_values
        return cls(
            assigned_items,
            centroids,
            cell_stats[:2].astype(np.int64),
            cell_stats[2:],
            items_per_shard,
        )

    def _visit(
        self, queries: DataFrame, select_cells: CellSelector, k: int
    ) -> DataFrame:
        if not len(self.centroids):
            return brute_force_search(queries.limit(0).toArrow(), self.items, k)
        routed_queries = materialize(
            _route_queries_to_shards(
                queries, select_cells, self.sizes, self.items_per_shard
            )
        )
        num_replicas = shard_replica_count(
            F.count("*"),
            F.lit(routed_queries.count()),
            get_shuffle_partitions(routed_queries),
        )
        shard_replicas = materialize(
            routed_queries.groupBy("shard").agg(num_replicas.alias("copies"))
        )
        cell_end, cell_size = (
            F.get(constant(counts.tolist(), "array<bigint>"), F.col("cell").cast("int"))
            for counts in (self.sizes[0].cumsum(), self.sizes[0])
        )
        shard = F.floor(
            (cell_end - 1 - F.pmod(F.xxhash64("item"), cell_size))
            / self.items_per_shard
        )
        inputs = self.items.drop("angle").withColumn("shard", shard), routed_queries
        return search_shards(
            *(lookup_join(df, shard_replicas, "shard") for df in inputs),
            partial(_make_cell_searcher, k=k),
        )

    def _nearest_cells(self, min_candidates: np.ndarray) -> CellSelector:
        """Return a selector of the nearest cells that cover `min_candidates` items, given as (unrestricted, restricted)."""
        centroids, sizes = self.centroids, self.sizes
        return (
            lambda queries: _count_items_in_nearer_cells(queries, centroids, sizes)
            < min_candidates[_kinds(queries), None]
        )

    def exact_findings(self, queries: DataFrame, k: int) -> DataFrame:
        """Return candidate matches that are guaranteed to include every query's top `k` items."""
        queries = queries.select(*QUERY_COLUMNS)
        centroids = self.centroids
        radii = self.radii

        def select_cells_by_bound(batch: pa.RecordBatch) -> np.ndarray:
            upper_bounds = np.cos(
                (_centroid_angles(batch, centroids) - radii[_kinds(batch)]).clip(min=0)
            )
            return (
                upper_bounds + SCORE_TOLERANCE
                >= np.asarray(batch["floor"].fill_null(-np.inf))[:, None]
            )

        initial_matches = self._visit(queries, self._nearest_cells(np.full(2, k)), k)
        return self._visit(
            with_score_threshold(queries, initial_matches, k), select_cells_by_bound, k
        )

    def items_to_see(
        self, queries: DataFrame, k: int, recall: float, sample_size: int
    ) -> np.ndarray:
        """Estimate how many items an unrestricted and a restricted query must scan to reach the target `recall`.

        The estimate comes from an exact search for `sample_size` random queries of each kind.
        """
        sample = materialize(
            top_k(
                queries.select(*QUERY_COLUMNS),
                ["restricted"],
                [F.xxhash64("query")],
                sample_size,
            ).drop("rank")
        )
        exact_matches = materialize(
            top_k_matches(brute_force_search(sample.toArrow(), self.items, k), k)
        )
        match_cells = lookup_join(
            self.items.select("item", "cell"), exact_matches, "item"
        )
        ground_truth = match_cells.join(sample, "query").toArrow()
        counts_by_kind = ([], [])
        for batch in _split_batches(ground_truth.to_batches()):
            nearer_counts = _count_items_in_nearer_cells(
                batch, self.centroids, self.sizes
            )[range(len(batch)), np.asarray(batch["cell"])]
            for kind, count in zip(_kinds(batch), nearer_counts):
                counts_by_kind[kind].append(count)
        return np.array(
            [
                max(np.quantile(counts or [0], recall, method="higher") + 1, k)
                for counts in counts_by_kind
            ]
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = TARGET_RECALL,
        sample_size: int = RECALL_SAMPLE_QUERIES,
    ) -> DataFrame:
        """Return each query's approximate top `k` items at about the target `recall`, with exact cosine scores.

        A query probes cells, nearest first, until it has scanned `items_to_see` items that it is allowed to match.
        """
        select_cells = self._nearest_cells(
            self.items_to_see(queries, k, recall, sample_size)
        )
        return top_k_matches(
            self._visit(queries.select(*QUERY_COLUMNS), select_cells, k), k
        )


def find_nearest_items(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    build_index: Callable[[DataFrame], IvfIndex] = IvfIndex.build,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the exact `k` most similar items for every query.

    Queries that fit in one block are broadcast for a brute-force search, which is cheaper than building
    an index. Larger query sets search the index that `build_index` returns for the items.
    """
    query_block = queries.select(*QUERY_COLUMNS).limit(queries_per_block + 1).toArrow()
    fits_in_block = len(query_block) <= queries_per_block
    return top_k_matches(
        (
            brute_force_search(query_block, items, k)
            if fits_in_block
            else build_index(items).exact_findings(queries, k)
        ),
        k,
    )
