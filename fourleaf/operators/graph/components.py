"""Connected components by randomized contraction.

Each iteration hash-partitions the edges into blocks of bounded size, which spreads out the edges of hubs.
Every node is assigned to the lowest-hash node it is connected to within any single block, which includes
its neighbours, and the graph is contracted to those groups. The graph shrinks by at least a constant factor
each time, so even a long chain takes a logarithmic number of iterations, each cheaper than the last.
(Based on Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.)
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.operators.graph.links import (
    NODE_KEY,
    contract_graph,
    resolve_final_groups,
)
from fourleaf.operators.joins import lookup_join
from fourleaf.workspace import materialize, materialize_with_metrics

LINKS_PER_BLOCK = 1_000_000


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node index in `range(num_nodes)` with the minimum index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _find_local_representatives(block: pa.Table) -> pa.Table:
    """Map each node to its `leader`: the node with the lowest hash (`lot`) in its component within the block."""
    endpoints = np.concatenate([block["node"], block["neighbor"]])
    endpoint_hashes = np.concatenate([block["node_lot"], block["neighbor_lot"]])
    # The hash is collision-free on 64-bit ids, so the rank of a hash is a unique node index.
    hashes, first_indices, node_indices = np.unique(
        endpoint_hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    labels = label_components(*node_indices.reshape(2, -1), len(hashes))
    network = pa.repeat(block["network"][0], len(nodes))
    return pa.table(
        {
            "network": network,
            "node": nodes,
            "leader": nodes[labels],
            "lot": hashes[labels],
        }
    )


def _assign_groups(links: DataFrame, num_blocks: int, iteration: int) -> DataFrame:
    edges = links.filter("node < neighbor").selectExpr(
        *NODE_KEY,
        "neighbor",
        f"xxhash64({iteration}, node) AS node_lot",
        f"xxhash64({iteration}, neighbor) AS neighbor_lot",
        f"pmod(hash({iteration}, node, neighbor), {num_blocks}) AS block",
    )
    schema = "network string, node bigint, leader bigint, lot bigint"
    representatives = edges.groupBy("network", "block").applyInArrow(
        _find_local_representatives, schema
    )
    return materialize(
        representatives.groupBy(*NODE_KEY).agg(F.min_by("leader", "lot").alias("group"))
    )


def connected_components(
    links: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return `component` (the minimum reachable node id) and `component_size` for each network and node."""
    groupings, num_links = [], links.count()
    while True:
        num_blocks = max(math.ceil(num_links / links_per_block), 1)
        groupings.append(_assign_groups(links, num_blocks, len(groupings)))
        if num_blocks == 1:
            break
        inter_group_links = contract_graph(links, groupings[-1]).filter(
            "node <> neighbor"
        )
        links, metrics = materialize_with_metrics(inter_group_links, size=F.count("*"))
        num_links = metrics["size"]
    members = resolve_final_groups(groupings)
    component_stats = members.groupBy("network", "group").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(members, component_stats, ["network", "group"]).drop("group")


def with_giant_component_flag(components: DataFrame) -> DataFrame:
    """Add an `in_giant` flag for nodes in each network's largest component, breaking ties by lowest component id."""
    components = materialize(components)
    giant_components = components.groupBy("network").agg(
        F.expr("min_by(component, struct(-component_size, component)) AS giant")
    )
    joined = lookup_join(components, materialize(giant_components), "network")
    return joined.withColumn("in_giant", F.expr("component = giant")).drop("giant")
