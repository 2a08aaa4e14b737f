"""Brandes dependency accumulation for networks whose links fit in one task, with sources partitioned across tasks.

Each task holds a network in compressed sparse row (CSR) format and runs breadth-first search from small batches of
sources. It emits only per-node sums, so per-(source, node) rows are never shuffled or stored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.operators.graph.links import NODE_KEY
from fourleaf.operators.joins import lookup_join
from fourleaf.operators.sizing import get_shuffle_partitions

LINKS_PER_TASK = 2_000_000
SUM_COLUMNS = ("credit", "reached", "inside")

_MAX_STEPS_PER_BATCH = 500_000
_MIN_STEPS_PER_TASK = 1_000_000


def _brandes_search(
    offsets: np.ndarray, neighbors: np.ndarray, masses: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    """Return each node's dependency and distance (-1 if unreachable) per source. A state is a (source, node) pair."""
    num_nodes = len(masses)
    frontier = np.arange(len(sources)) * num_nodes + sources
    levels = []
    (path_counts, dependency), (distance, last_edge) = np.zeros(
        (2, len(sources) * num_nodes)
    ), np.full((2, len(sources) * num_nodes), -1)
    path_counts[frontier], distance[frontier] = 1, 0
    while len(frontier):
        nodes = frontier % num_nodes
        degrees = offsets[nodes + 1] - offsets[nodes]
        edge_indices = np.repeat(
            offsets[nodes + 1] - degrees.cumsum(), degrees
        ) + np.arange(degrees.sum())
        children = np.repeat(frontier - nodes, degrees) + neighbors[edge_indices]
        is_unvisited = distance[children] < 0
        parents = np.repeat(frontier, degrees)[is_unvisited]
        children = children[is_unvisited]
        levels.append((parents, children))
        np.add.at(path_counts, children, path_counts[parents])
        # Deduplicate the next frontier: of all edges reaching a state, exactly one remains in `last_edge`.
        distance[children], last_edge[children] = len(levels), np.arange(len(children))
        frontier = children[last_edge[children] == np.arange(len(children))]
    for parents, children in reversed(levels[1:]):
        np.add.at(
            dependency,
            parents,
            path_counts[parents]
            / path_counts[children]
            * (masses[children % num_nodes] + dependency[children]),
        )
    return np.reshape([dependency, distance], (2, len(sources), num_nodes))


def _sum_dependencies(sources: pa.Table, links: pa.Table) -> pa.Table:
    links = links.sort_by([("node", "ascending"), ("neighbor", "ascending")])
    sources = sources.sort_by("node")
    nodes = np.union1d(links["node"], sources["node"])
    neighbors = nodes.searchsorted(links["neighbor"])
    source_indices = nodes.searchsorted(sources["node"])
    offsets = np.append(np.searchsorted(links["node"], nodes), len(links))
    masses = np.zeros(len(nodes), np.int64)
    masses[neighbors], masses[source_indices] = links["neighbor_mass"], sources["mass"]

    sums = np.zeros((len(SUM_COLUMNS), len(nodes)))
    batch_size = max(_MAX_STEPS_PER_BATCH // (len(links) + len(nodes)), 1)
    for start in range(0, len(source_indices), batch_size):
        dependency, distance = _brandes_search(
            offsets, neighbors, masses, source_indices[start : start + batch_size]
        )
        sums += np.asarray(sources["share"][start : start + batch_size]) @ [
            dependency,
            distance >= 0,
            (distance - 1).clip(0),
        ]
    network = pa.repeat((sources if len(sources) else links)["network"][0], len(nodes))
    return pa.table(
        [network, nodes, masses, *sums], [*NODE_KEY, "mass", *SUM_COLUMNS]
    ).filter(sums[1] > 0)


def compute_local_dependencies(
    links: DataFrame, sources: DataFrame, networks: DataFrame
) -> DataFrame:
    """Return one row per task and node, with its `mass` and the `SUM_COLUMNS` summed over that task's sources.

    Each source is weighted by its `share`. `credit` sums the node's dependency, `reached` whether it is reachable,
    and `inside` the number of intermediate nodes on a shortest path to it.
    `networks` lists the networks to search, with their `n_links` and `n_sources`.
    """
    num_partitions_sql = f"least(ceil(n_links / {_MIN_STEPS_PER_TASK} * n_sources), n_sources, {get_shuffle_partitions(links)})"
    networks = networks.selectExpr(
        "network", f"greatest({num_partitions_sql}, 1) AS parts"
    )
    partitioned_sources = lookup_join(sources, networks, "network").withColumn(
        "part", F.expr("pmod(xxhash64(node), parts)")
    )
    replicated_links = lookup_join(links, networks, "network").withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    )
    partitioned_sources, replicated_links = (
        df.repartition(get_shuffle_partitions(links), "network", "part").groupBy(
            "network", "part"
        )
        for df in (
            partitioned_sources.select(*NODE_KEY, "part", "mass", "share"),
            replicated_links.drop("parts"),
        )
    )
    schema = sources.selectExpr(
        *NODE_KEY, "bigint(mass) AS mass", *(f"0D AS {name}" for name in SUM_COLUMNS)
    ).schema
    return partitioned_sources.cogroup(replicated_links).applyInArrow(
        _sum_dependencies, schema
    )
