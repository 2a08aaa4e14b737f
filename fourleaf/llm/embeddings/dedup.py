"""Deduplicate embeddings by linking pairs that meet a cosine threshold and keeping one row per connected component.

1. Identical vectors are collapsed before any comparison. Vectors of each dimension are clustered separately.
2. Each vector is assigned to enough of its nearest clusters that pairs at the threshold are likely to share one.
   A cluster that is too large for one task is hash-partitioned into shards.
3. A robust-pruned graph is built for each shard, and each vector's adjacency lists are merged across its shards.
4. Each vector runs a range search on every shard of its clusters, starting at the medoids and following the merged
   lists. Candidate pairs are verified in double precision and counted in the shared cluster with the lowest id.
5. If the `audit` reports low recall, the search is retried with overlap and beam doubled, and eventually falls back
   to comparing all pairs.

Tasks return only counts and spanning links, never the full list of pairs. Counting the links within a group of
distinct near-duplicates is quadratic in the group size, but the work is spread over tasks of bounded size.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.llm.embeddings.audit import (
    audited_recall,
    generate_synthetic_neighbors,
    count_exact_neighbors,
)
from fourleaf.llm.embeddings.clusters import (
    fit_centroids,
    nearest_clusters,
    shared_cluster_rate,
)
from fourleaf.llm.embeddings.flat_graph import (
    build_graph,
    build_padded_adjacency,
    pair_cosines,
    range_search,
)
from fourleaf.llm.embeddings.vectors import to_unit_vectors, perturb_to_cosine
from fourleaf.llm.frames import bounded_sample
from fourleaf.llm.linking import LinkStats, build_equivalence_classes, with_components
from fourleaf.llm.texts import lengths_to_offsets
from fourleaf.operators.batches import to_matrix
from fourleaf.operators.joins import lookup_join
from fourleaf.operators.sizing import collect_at_most, get_shuffle_partitions
from fourleaf.workspace import materialize, scratch

log = logging.getLogger(__name__)

_SAMPLES_PER_CENTROID = 32
_SHARD_FILL_FACTOR = 0.4
# The range search also traverses vectors whose cosine is up to this far below the link threshold.
_RANGE_SEARCH_MARGIN = 0.05
_MOST_FITTED_OVERLAP = 64
_MAX_FREQUENT_LENGTHS = 4096
_CLUSTER_PAIR_BATCH_SIZE = 1 << 24
# A cluster id stores the vector dimension above this many low bits.
_CLUSTER_BITS = 32
_SINGLE_CLUSTER_EXPR = f"array(shiftleft(bigint(size(vector)), {_CLUSTER_BITS}))"
_LINK_STATS_SCHEMA = (
    "node bigint, id bigint, partners bigint, links bigint, leader bigint"
)

# Maps (shard, queries, min_cosine) to a boolean mask with one row per query, marking its matches in the shard.
SearchFunction = Callable[[pa.Table, pa.Table, float], np.ndarray]


@dataclass(frozen=True)
class GraphIndexConfig:
    """Settings for building the graph index and auditing its recall.

    Each vector is assigned to at least `overlap` shards of up to roughly `shard_rows` rows. `beam` is the search
    beam width. Centroids are fitted on `sample_rows` vectors, or 32 per centroid if that is more, and the audit also
    samples `sample_rows` vectors. If recall is below `min_recall`, the index is rebuilt, up to `attempts` builds in
    total, before falling back to exact search.
    """

    overlap: int = 5
    beam: int = 24
    shard_rows: int = 3072
    sample_rows: int = 4096
    min_recall: float = 0.95
    attempts: int = 3


class NearDuplicateResult(NamedTuple):
    """The result `rows` and the audited `recall`, which is 1 for an exact search and None if there are no vectors."""

    rows: DataFrame
    recall: float | None


def _fit_clusters(
    same_dim_df: DataFrame, size: int, threshold: float, index: GraphIndexConfig
) -> tuple[list[np.ndarray], int]:
    """Fit centroids for `size` vectors of the same dimension and return them with the overlap to use.

    The overlap grows until clustering accounts for at most a third of the allowed miss rate, or the cap is reached.
    """
    overlap = index.overlap
    while True:
        centroids_per_subspace = math.ceil(
            math.sqrt(size * overlap / (index.shard_rows * _SHARD_FILL_FACTOR))
        )
        sample = bounded_sample(
            same_dim_df,
            max(index.sample_rows, _SAMPLES_PER_CENTROID * centroids_per_subspace),
            "vector",
        ).toArrow()
        unit_vectors = to_unit_vectors(sample["vector"])
        centroids = fit_centroids(unit_vectors, centroids_per_subspace)
        miss_rate = 1 - shared_cluster_rate(
            unit_vectors,
            perturb_to_cosine(unit_vectors, threshold, seed=0),
            centroids,
            overlap,
        )
        if 3 * miss_rate <= 1 - index.min_recall or overlap >= _MOST_FITTED_OVERLAP:
            return centroids, overlap
        overlap += overlap // 3 + 1


def _with_clusters(
    distinct_df: DataFrame, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    """Add a `clusters` column. A dimension with too few vectors to fill several clusters gets a single cluster."""

    def cluster_dimension(dim: int, size: int) -> DataFrame:
        same_dim_df = distinct_df.filter(F.size("vector") == dim)
        broadcast_model = distinct_df.sparkSession.sparkContext.broadcast(
            _fit_clusters(same_dim_df, size, threshold, index)
        )

        @F.arrow_udf("array<bigint>")
        def assign_clusters(vectors: pa.Array) -> pa.Array:
            return pa.array(
                (
                    dim << _CLUSTER_BITS
                    | nearest_clusters(to_unit_vectors(vectors), *broadcast_model.value)
                ).tolist()
            )

        return same_dim_df.withColumn("clusters", assign_clusters("vector"))

    dim_counts_df = (
        distinct_df.groupBy(F.size("vector"))
        .count()
        .filter(F.col("count") > index.shard_rows * _SHARD_FILL_FACTOR)
    )
    frequent_dims = dict(
        collect_at_most(
            dim_counts_df, _MAX_FREQUENT_LENGTHS, "frequent lengths of vectors"
        )
    )
    rare_dims_df = distinct_df.filter(
        ~F.size("vector").isin(*frequent_dims)
    ).withColumn("clusters", F.expr(_SINGLE_CLUSTER_EXPR))
    return materialize(
        reduce(
            DataFrame.union,
            map(cluster_dimension, frequent_dims, frequent_dims.values()),
            rare_dims_df,
        )
    )


def _compute_shard_counts(clustered_df: DataFrame, shard_rows: int) -> DataFrame:
    cluster_sizes_df = (
        clustered_df.select(F.explode("clusters").alias("cluster"))
        .groupBy("cluster")
        .count()
    )
    return materialize(
        cluster_sizes_df.selectExpr("cluster", f"ceil(count / {shard_rows}) AS shards")
    )


def _assign_cluster_shards(
    clustered_df: DataFrame, shard_counts_df: DataFrame
) -> DataFrame:
    """Return one row per vector and `cluster`, with the cluster's shard count (`shards`) and a hash-assigned `shard`."""
    members_df = lookup_join(
        clustered_df.withColumn("cluster", F.explode("clusters")),
        shard_counts_df,
        "cluster",
    )
    return members_df.withColumn(
        "shard", F.expr("pmod(xxhash64(vector, cluster), shards)")
    )


def _apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    # Groups are small but CPU-intensive, so set the partition count explicitly to stop Spark coalescing by size.
    return (
        df.repartition(get_shuffle_partitions(df), *keys)
        .groupBy(*keys)
        .applyInArrow(func, schema)
    )


def _build_merged_adjacency(members_df: DataFrame, beam: int) -> DataFrame:
    def build_shard_adjacency(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("id", "ascending"), ("copies", "ascending")])
        graph = build_graph(to_unit_vectors(shard["vector"]).astype(np.float32), beam)
        offsets = lengths_to_offsets((graph >= 0).sum(axis=1)).astype(np.int32)
        nodes = shard["node"].to_numpy()
        return pa.table(
            {
                "node": nodes,
                "neighbors": pa.ListArray.from_arrays(
                    offsets, nodes[graph[graph >= 0]]
                ),
            }
        )

    adjacency_df = _apply_per_group(
        members_df,
        ["cluster", "shard"],
        build_shard_adjacency,
        "node bigint, neighbors array<bigint>",
    )
    merged_neighbors = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("neighbors")))
    )
    return adjacency_df.groupBy("node").agg(merged_neighbors.alias("neighbors"))


def _search_graph(
    shard: pa.Table, queries: pa.Table, min_cosine: float, beam: int
) -> np.ndarray:
    """Run a range search for each query on the merged graph, using only edges within the shard."""
    neighbor_lists = shard["neighbors"].combine_chunks()
    targets = pc.index_in(neighbor_lists.flatten(), shard["node"].combine_chunks())
    sources = neighbor_lists.value_parent_indices().filter(targets.is_valid())
    graph = build_padded_adjacency(
        sources.to_numpy(), targets.drop_null().to_numpy(), len(shard)
    )
    shard_vectors, query_vectors = (
        to_unit_vectors(rows["vector"]).astype(np.float32) for rows in (shard, queries)
    )
    return range_search(shard_vectors, graph, query_vectors, beam, min_cosine)


def _search_brute_force(
    shard: pa.Table, queries: pa.Table, min_cosine: float
) -> np.ndarray:
    return (
        to_unit_vectors(queries["vector"]) @ to_unit_vectors(shard["vector"]).T
        >= min_cosine
    )


def _candidate_pairs(
    table: pa.Table, search_fn: SearchFunction, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that match in either direction, within a single shard or between two shards."""
    split_index = pc.sum(pc.less(table["shard"], table["high"])).as_py()
    low_shard = table[:split_index]
    high_shard = table[split_index:]
    if table["low"][0] == table["high"][0]:
        matches = search_fn(table, table, min_cosine)
        matches = np.triu(matches | matches.T, 1)
    elif len(low_shard) and len(high_shard):
        matches = (
            search_fn(high_shard, low_shard, min_cosine)
            | search_fn(low_shard, high_shard, min_cosine).T
        )
    else:
        return
    batch_size = max(
        _CLUSTER_PAIR_BATCH_SIZE // (len(high_shard) * len(table["clusters"][0]) ** 2),
        1,
    )
    for start in range(0, len(matches), batch_size):
        rows, columns = matches[start : start + batch_size].nonzero()
        if len(rows):
            yield start + rows, split_index + columns


def _link_shards(
    table: pa.Table, search_fn: SearchFunction, threshold: float
) -> pa.Table:
    """Compute link statistics for verified pairs, skipping pairs that share a cluster with a lower id.

    A synthetic neighbor (negative node id) only counts a match with the audit probe it was generated from.
    """
    table = table.sort_by(
        [("shard", "ascending"), ("id", "ascending"), ("copies", "ascending")]
    )
    vectors = to_unit_vectors(table["vector"])
    clusters = to_matrix(table["clusters"])
    nodes = table["node"].to_numpy()
    lower_clusters = np.where(clusters < table["cluster"][0].as_py(), clusters, -1)
    stats = LinkStats(table["copies"].to_numpy())
    for left, right in _candidate_pairs(
        table, search_fn, threshold - _RANGE_SEARCH_MARGIN
    ):
        is_lowest_shared_cluster = ~(
            lower_clusters[left, :, None] == clusters[right, None, :]
        ).any(axis=(1, 2))
        left = left[is_lowest_shared_cluster]
        right = right[is_lowest_shared_cluster]
        stats.partners[
            np.where(nodes[left] < 0, left, right)[nodes[left] == ~nodes[right]]
        ] = 1
        is_verified = (
            (nodes[left] >= 0)
            & (nodes[right] >= 0)
            & (pair_cosines(vectors, left, vectors, right) >= threshold)
        )
        stats.add(left[is_verified], right[is_verified])
    columns = {
        "partners": stats.partners,
        "links": stats.links,
        "leader": table["id"].take(stats.leader),
    }
    return pa.table({"node": nodes, "id": table["id"], **columns}).filter(
        stats.partners > 0
    )


def _link_clusters(
    members_df: DataFrame, search_fn: SearchFunction, threshold: float
) -> DataFrame:
    """Compute link statistics for every pair of shards in a cluster, including each shard paired with itself."""
    shard_pairs_df = members_df.withColumn(
        "partner", F.expr("explode(sequence(0, shards - 1))")
    ).withColumns(
        {"low": F.least("shard", "partner"), "high": F.greatest("shard", "partner")}
    )
    group_keys = ["cluster", "low", "high"]
    return _apply_per_group(
        shard_pairs_df,
        group_keys,
        lambda rows: _link_shards(rows, search_fn, threshold),
        _LINK_STATS_SCHEMA,
    )


def _find_approximate_links(
    distinct_df: DataFrame, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    with scratch(distinct_df.sparkSession) as keep:
        clustered_df = _with_clusters(distinct_df, threshold, index)
        shard_counts_df = _compute_shard_counts(clustered_df, index.shard_rows)
        indexed_df = clustered_df.join(
            _build_merged_adjacency(
                _assign_cluster_shards(clustered_df, shard_counts_df), index.beam
            ),
            "node",
        )
        members_df = _assign_cluster_shards(materialize(indexed_df), shard_counts_df)
        return keep(
            _link_clusters(
                members_df, partial(_search_graph, beam=index.beam), threshold
            )
        )


def _find_exact_links(
    distinct_df: DataFrame, threshold: float, shard_rows: int
) -> DataFrame:
    clustered_df = distinct_df.withColumn("clusters", F.expr(_SINGLE_CLUSTER_EXPR))
    members_df = _assign_cluster_shards(
        clustered_df, _compute_shard_counts(clustered_df, shard_rows)
    )
    return materialize(_link_clusters(members_df, _search_brute_force, threshold))


def _find_links_with_recall(
    distinct_df: DataFrame, threshold: float, index: GraphIndexConfig
) -> tuple[DataFrame, float | None]:
    spark = distinct_df.sparkSession
    probes = bounded_sample(distinct_df, index.sample_rows, "id", "vector").toArrow()
    if not len(probes):
        return _find_exact_links(distinct_df, threshold, index.shard_rows), None
    ground_truth = count_exact_neighbors(distinct_df, probes, threshold)
    synthetic_df = generate_synthetic_neighbors(spark, probes, threshold)
    for _ in range(index.attempts):
        link_stats_df = _find_approximate_links(
            distinct_df.unionByName(synthetic_df), threshold, index
        )
        recall = audited_recall(link_stats_df, ground_truth, len(probes))
        if recall >= index.min_recall:
            return link_stats_df.filter("node >= 0"), recall
        log.warning("Recall is only %.3f with %s", recall, index)
        index = replace(index, overlap=2 * index.overlap, beam=2 * index.beam)
    return _find_exact_links(distinct_df, threshold, index.shard_rows), 1.0


def _prepare_vectors(rows: DataFrame, vector: str, identity: str) -> DataFrame:
    """Select each row's `id`, `vector` and vector `digest`. The last two are null for rows that cannot be linked."""
    input_df = rows.select(
        F.col(identity).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    is_valid = F.expr(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )
    digest = F.struct(
        F.xxhash64("vector").alias("high"), F.xxhash64(F.lit(1), "vector").alias("low")
    )
    return input_df.select(
        "id",
        F.when(is_valid, F.col("vector")).alias("vector"),
        F.when(is_valid, digest).alias("digest"),
    )


def find_embedding_near_duplicates(
    rows: DataFrame,
    threshold: float = 0.9,
    vector: str = "embedding",
    identity: str = "vec_id",
    index: GraphIndexConfig = GraphIndexConfig(),
) -> NearDuplicateResult:
    """Link vectors with a cosine similarity of at least `threshold`.

    Pairs below the threshold are never linked, but a few qualifying pairs may be missed.

    Returns one row per input row, with only the integer `identity` column, `n_links` (the number of other rows
    linked directly), `component_id` (the smallest id in the row's connected component) and `kept` (whether the
    row has that id).

    A row is never linked if its id is null, or if its vector is null, empty, all zeros, or contains a null or
    non-finite value. Vectors may have any dimension and are only compared with others of the same dimension.
    Identical vectors are always linked, the threshold is inclusive, and a repeated row is treated like any other
    duplicate. Empty input gives empty output, and other columns are ignored.
    """
    prepared_df = _prepare_vectors(rows, vector, identity)
    with scratch(rows.sparkSession) as keep:
        classes_df = build_equivalence_classes(
            prepared_df.filter("vector IS NOT NULL"), ["digest", "vector"]
        )
        link_stats_df, recall = _find_links_with_recall(
            classes_df.drop("digest"), threshold, index
        )
        components_df = with_components(
            prepared_df.drop("vector"), classes_df, link_stats_df, ["digest"]
        )
        is_kept = F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
        result_df = components_df.select(
            F.col("id").alias(identity), "n_links", "component_id", is_kept
        )
        return NearDuplicateResult(keep(result_df), recall)
