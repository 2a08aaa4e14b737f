"""Split networks at articulation points into biconnected components (blocks), which no shortest path re-enters.

Each edge of a BFS spanning forest is identified by its child node. Every non-tree edge (chord) closes a cycle, and
all edges of a cycle lie in one block. Both endpoints of every chord therefore walk up the forest, one level per
iteration, linking the tree edges they traverse; the blocks are the connected components of this auxiliary graph.
Endpoint pairs are deduplicated at each level, so no iteration holds more pairs than there are links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.operators.graph.components import connected_components
from fourleaf.operators.graph.links import (
    NEIGHBOR_KEY,
    NODE_KEY,
    make_link_joiner,
    bfs_levels,
    to_undirected_links,
)
from fourleaf.operators.joins import lookup_join
from fourleaf.workspace import materialize, scratch


def _build_spanning_forest(links: DataFrame, nodes: DataFrame) -> list[DataFrame]:
    """Return the BFS forest's levels, deepest first, with `parent`, `depth`, subtree mass `below` and tree `size`."""
    follow = make_link_joiner(links)

    def expand_frontier(frontier: DataFrame, recent_levels: DataFrame) -> DataFrame:
        candidates = follow(frontier).selectExpr(
            "network", "neighbor AS node", "size", "node AS via", "false AS known"
        )
        grouped = candidates.union(
            recent_levels.selectExpr(*NODE_KEY, "size", "parent", "true")
        ).groupBy(*NODE_KEY, "size")
        reached = grouped.agg(
            F.expr("min(via) AS parent"), F.expr("bool_or(known) AS known")
        )
        return reached.filter("NOT known").drop("known")

    trees = (
        connected_components(links.withColumn("weight", F.lit(1)))
        .join(nodes, NODE_KEY)
        .groupBy("network", "component")
    )
    roots = (
        trees.sum("mass")
        .toDF(*NODE_KEY, "size")
        .selectExpr("*", "bigint(NULL) AS parent")
    )
    levels, child_masses = [], nodes.limit(0)
    for depth, level in reversed(list(enumerate(bfs_levels(roots, expand_frontier)))):
        subtree_masses = (
            nodes.join(level, NODE_KEY, "semi")
            .union(child_masses)
            .groupBy(*NODE_KEY)
            .agg(F.sum("mass").alias("below"))
        )
        levels.append(
            materialize(
                level.join(subtree_masses, NODE_KEY).withColumn("depth", F.lit(depth))
            )
        )
        child_masses = levels[-1].select("network", "parent", "below")
    return levels


def _link_cycle_edges(chords: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return links between the tree edges that lie on the fundamental cycle of one of the `chords`."""
    link_cols = [*NODE_KEY, "neighbor"]
    cycle_links = [chords.select(link_cols)]
    pending_pairs = chords.select(link_cols).limit(0)
    # Stop before depth 1, where both nodes of every pair have the root as their parent.
    for depth, level in zip(range(len(levels) - 1, 1, -1), levels):
        parents = level.select(*NODE_KEY, "parent")
        pairs = (
            chords.filter(F.col("depth") == depth)
            .select(link_cols)
            .union(pending_pairs)
        )
        with_node_parent = lookup_join(
            pairs.distinct(), parents, NODE_KEY, keys_like=pairs
        )
        with_both_parents = lookup_join(
            with_node_parent,
            parents.toDF(*NEIGHBOR_KEY, "other"),
            NEIGHBOR_KEY,
            "left",
            pairs,
        )
        unmerged_pairs = materialize(
            with_both_parents.withColumn(
                "other", F.coalesce("other", "neighbor")
            ).filter("parent <> other")
        )
        pending_pairs = unmerged_pairs.select("network", "parent", "other")
        cycle_links += [unmerged_pairs.select(*NODE_KEY, "parent"), pending_pairs]
    arcs = (
        reduce(DataFrame.union, cycle_links)
        .toDF("network", "src", "dst")
        .withColumn("weight", F.lit(1))
    )
    return materialize(to_undirected_links(arcs))


def split_biconnected_components(
    links: DataFrame, nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the links and nodes of all blocks, with `network` as a struct of the original network and a `block` id.

    `nodes` has columns (network, node, mass). An articulation point belongs to several blocks. In each, its `mass`
    includes all nodes reached through it, so the masses in every block sum to the mass of the connected component.
    """
    block_key_expr = "struct(network, block) AS network"
    with scratch(links.sparkSession) as keep:
        links = links.select(*NODE_KEY, "neighbor")
        levels = _build_spanning_forest(links, nodes)
        forest = materialize(reduce(DataFrame.union, levels))
        neighbor_depths = forest.select(*NODE_KEY, "depth").toDF(
            *NEIGHBOR_KEY, "other_depth"
        )
        links_with_depths = lookup_join(
            lookup_join(links, forest, NODE_KEY),
            neighbor_depths,
            NEIGHBOR_KEY,
            keys_like=links,
        )
        upward_links = materialize(
            links_with_depths.filter(
                "other_depth < depth OR other_depth = depth AND neighbor < node"
            )
        )
        edge_components = connected_components(
            _link_cycle_edges(upward_links.filter("neighbor <> parent"), levels)
        )
        tree_edges = (
            forest.filter("depth > 0")
            .join(edge_components, NODE_KEY, "left")
            .withColumn("block", F.coalesce("component", "node"))
        )
        tree_edges = materialize(tree_edges)

        block_links = lookup_join(
            upward_links, tree_edges.select(*NODE_KEY, "block"), NODE_KEY
        ).selectExpr(
            block_key_expr,
            "stack(2, node, neighbor, neighbor, node) AS (node, neighbor)",
        )
        endpoints = tree_edges.selectExpr(
            block_key_expr,
            "size",
            "stack(2, node, below, 0L, parent, NULL, below) AS (node, own, less)",
        )
        block_nodes = endpoints.groupBy(*NODE_KEY).agg(
            F.expr("coalesce(sum(own), max(size)) - sum(less) AS mass")
        )
        return keep(block_links), keep(block_nodes)
