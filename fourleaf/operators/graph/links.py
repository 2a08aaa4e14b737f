"""Helpers for building, traversing and contracting undirected links."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.operators.joins import SaltedRows, iterative_lookup_join
from fourleaf.operators.sizing import fits_broadcast, is_tiny, get_shuffle_partitions
from fourleaf.workspace import checkpoint, checkpoint_with_metrics, materialize

NODE_KEY = ["network", "node"]
NEIGHBOR_KEY = ["network", "neighbor"]


def to_undirected_links(arcs: DataFrame) -> DataFrame:
    """Symmetrize (network, src, dst, weight) arcs, dropping self-loops and summing the weights of opposite arcs."""
    endpoints_expr = "stack(2, src, dst, dst, src) AS (node, neighbor)"
    bidirectional = arcs.filter("src <> dst").selectExpr(
        "network", endpoints_expr, "weight"
    )
    return bidirectional.groupBy(*NODE_KEY, "neighbor").agg(
        F.sum("weight").alias("weight")
    )


def make_link_joiner(links: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins checkpointed rows keyed by node to their links, for reuse across a traversal.

    The links are broadcast if they fit. Otherwise hub nodes are salted, with salt counts computed once for all steps.
    A few rows at a hub can fan out to very many, so the join keeps full parallelism however small its input is.
    """
    num_partitions = get_shuffle_partitions(links)
    if not fits_broadcast(links):
        return partial(SaltedRows(links, NODE_KEY).join, tasks=num_partitions)
    can_fan_out = not is_tiny(links)

    def join_links(df: DataFrame) -> DataFrame:
        if can_fan_out and df.rdd.getNumPartitions() < num_partitions:
            df = df.repartition(num_partitions)
        return df.join(F.broadcast(links), NODE_KEY)

    return join_links


def bfs_levels(
    start: DataFrame, expand_frontier: Callable[[DataFrame, DataFrame], DataFrame]
) -> list[DataFrame]:
    """Run a BFS and return its levels. `expand_frontier(frontier, recent_levels)` computes the next level."""
    levels = [checkpoint(start)]
    while True:
        recent_levels = reduce(DataFrame.union, levels[-2:])
        level, metrics = checkpoint_with_metrics(
            expand_frontier(levels[-1], recent_levels), size=F.count("*")
        )
        if not metrics["size"]:
            return levels
        levels.append(level)


def contract_graph(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Contract each group in (network, node, group) to a single node. Links within a group become a self-loop."""
    with_src_group = iterative_lookup_join(
        links, groups.toDF(*NODE_KEY, "from_group"), NODE_KEY
    )
    with_both_groups = iterative_lookup_join(
        with_src_group,
        groups.toDF(*NEIGHBOR_KEY, "to_group"),
        NEIGHBOR_KEY,
        keys_like=links,
    )
    return (
        with_both_groups.groupBy("network", "from_group", "to_group")
        .agg(F.sum("weight"))
        .toDF(*NODE_KEY, "neighbor", "weight")
    )


def resolve_final_groups(groupings: Sequence[DataFrame]) -> DataFrame:
    """Map each original node to its final `group` by composing the groupings of successive contractions.

    Groupings are joined in reverse, starting with the smallest. A node missing from a later one keeps its group.
    """
    *earlier, final = groupings
    for grouping in reversed(earlier):
        joined = iterative_lookup_join(
            grouping,
            final.toDF("network", "group", "final"),
            ["network", "group"],
            "left",
        )
        final = materialize(
            joined.selectExpr(*NODE_KEY, "coalesce(final, group) AS group")
        )
    return final
