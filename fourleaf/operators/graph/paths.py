"""Unweighted shortest paths and betweenness centrality.

Both use multi-source breadth-first search (BFS). In an undirected graph the neighbours of one level
lie in the previous, same or next level, so each step shuffles three levels rather than the whole
visited set. Betweenness delegates networks and blocks that fit in a single task to `adjacency`.

Larger networks are searched from a random sample of k sources. Over- or undersampling peripheral nodes
shifts the mean distance from the sources to all nodes, and shifts the mean distance between sources twice as much.
Twice the first minus the second cancels this error, leaving a standard error below 3 / k of the true mean
regardless of topology: 0.6% for 512 sources.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.operators.graph.adjacency import (
    LINKS_PER_TASK,
    SUM_COLUMNS,
    compute_local_dependencies,
)
from fourleaf.operators.graph.cuts import split_biconnected_components
from fourleaf.operators.graph.links import (
    NEIGHBOR_KEY,
    NODE_KEY,
    make_link_joiner,
    resolve_final_groups,
    bfs_levels,
)
from fourleaf.operators.joins import lookup_join
from fourleaf.operators.ordering import top_k
from fourleaf.operators.splits import SEED, shuffle_key
from fourleaf.workspace import (
    checkpoint,
    materialize,
    materialize_with_metrics,
    release,
    scratch,
)

MAX_SOURCES = 512
STATES_PER_BATCH = 200_000_000
_PERIPHERAL_SOURCES = 64
_MIN_PRUNED_FRACTION = 0.05
# Below this threshold, an all-pairs search is cheaper than finding the articulation points.
_MIN_STATES_TO_SPLIT = 100_000_000

LinkJoiner = Callable[[DataFrame], DataFrame]
# Takes (links, nodes, sources) and returns the per-node sums computed by `_totals`.
DependencyTotalsFn = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


def _sample_nodes(nodes: DataFrame, size: int, seed: int) -> DataFrame:
    return top_k(
        nodes, ["network"], [shuffle_key("node", seed, "sources"), "node"], size
    )


def _multi_source_bfs(follow: LinkJoiner, sources: DataFrame) -> DataFrame:
    """Return (network, node, word, bits, distance) rows, where `bits` is a bitmask of the sources at that distance."""

    def expand_frontier(frontier: DataFrame, recent_levels: DataFrame) -> DataFrame:
        candidates = follow(frontier).selectExpr(
            "network", "neighbor AS node", "word", "bits", "0L AS known"
        )
        grouped = candidates.union(
            recent_levels.selectExpr(*NODE_KEY, "word", "0L", "bits")
        ).groupBy(*NODE_KEY, "word")
        return grouped.agg(F.expr("bit_or(bits) & ~bit_or(known) AS bits")).filter(
            "bits <> 0"
        )

    start = sources.selectExpr(
        *NODE_KEY, "(rank - 1) DIV 64 AS word", "shiftleft(1L, (rank - 1) % 64) AS bits"
    )
    levels = (
        level.withColumn("distance", F.lit(distance))
        for distance, level in enumerate(bfs_levels(start, expand_frontier))
    )
    return reduce(DataFrame.union, levels)


def _distance_stats(reach: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each network's source count, minimum and maximum source eccentricity, and mean distance."""
    counts_by_distance = (
        lookup_join(
            reach, sources.selectExpr(*NODE_KEY, "1 AS is_source"), NODE_KEY, "left"
        )
        .groupBy("network", "distance", "word")
        .agg(
            F.expr("sum(bit_count(bits)) AS pairs"),
            F.expr("sum(bit_count(bits) * is_source) AS inner_pairs"),
            F.expr("bit_count(bit_or(bits)) AS sources"),
        )
        .groupBy("network", "distance")
        .agg(*(F.sum(name).alias(name) for name in ("pairs", "inner_pairs", "sources")))
    )
    mean_to_all, mean_between_sources = (
        f"sum(distance * {name}) / (sum({name}) - max(sources))"
        for name in ("pairs", "inner_pairs")
    )
    return counts_by_distance.groupBy("network").agg(
        F.expr("max(sources) AS n_sources"),
        F.expr("max(struct(sources, distance)).distance AS shortest_search"),
        F.expr("max(distance) AS diameter"),
        F.expr(f"2 * {mean_to_all} - {mean_between_sources} AS avg_path_length"),
    )


def _search_from_periphery(follow: LinkJoiner, reach: DataFrame) -> DataFrame:
    """Run a BFS from the farthest nodes of a previous search and return the `longest` distance per network."""
    max_distances = reach.groupBy(*NODE_KEY).agg(F.max("distance").alias("far"))
    peripheral_nodes = top_k(
        max_distances, ["network"], [F.desc("far"), "node"], _PERIPHERAL_SOURCES
    )
    return (
        _multi_source_bfs(follow, peripheral_nodes)
        .groupBy("network")
        .agg(F.max("distance").alias("longest"))
    )


def path_statistics(
    links: DataFrame, max_sources: int = MAX_SOURCES, seed: int = SEED
) -> DataFrame:
    """Compute the size, mean degree, diameter and mean distance of each network, which must be connected.

    Distances are exact up to `max_sources` nodes, and estimated from that many random sources otherwise.
    The diameter is at most twice the minimum source eccentricity. Unless this bound proves the estimate to be at
    least three quarters of the true diameter, a second BFS runs from the farthest nodes found.
    """
    follow = make_link_joiner(links.select(*NODE_KEY, "neighbor"))
    degrees = links.groupBy(*NODE_KEY).count()
    sources = materialize(_sample_nodes(degrees, max_sources, seed))
    reach = _multi_source_bfs(follow, sources)
    sizes = degrees.groupBy("network").agg(
        F.expr("count(*) AS n_nodes"), F.expr("sum(count) DIV 2 AS n_edges")
    )
    stats = sizes.join(_distance_stats(reach, sources), "network")

    needs_second_pass = F.expr(
        "n_sources < n_nodes AND diameter < 1.5 * shortest_search"
    )
    stats, metrics = materialize_with_metrics(
        stats, unproven=F.count_if(needs_second_pass)
    )
    if metrics["unproven"]:
        second_pass = _search_from_periphery(
            follow,
            lookup_join(reach, stats.filter(needs_second_pass), "network", "semi"),
        )
        stats = stats.join(second_pass, "network", "left").withColumn(
            "diameter", F.greatest("diameter", "longest")
        )
    return stats.selectExpr(
        "network",
        "n_nodes",
        "n_edges",
        "2 * n_edges / n_nodes AS avg_degree",
        "diameter",
        "avg_path_length",
    )


def _rescale_sampled_credits(totals: DataFrame, sources: DataFrame) -> DataFrame:
    """Rescale the credits from sampled sources so that peripheral sources do not skew their total.

    The total counts the interior nodes of all shortest paths, so it gets the same correction as the mean distance.
    """
    with_end_shares = lookup_join(
        totals,
        sources.selectExpr(*NODE_KEY, "share * pair_scale AS end_share"),
        NODE_KEY,
        "left",
    )
    factor_expr = "greatest(2 - coalesce(try_divide(sum(inside * end_share), sum(inside * mass)), 1), 0) AS factor"
    factors = materialize(with_end_shares.groupBy("network").agg(F.expr(factor_expr)))
    return lookup_join(totals, factors, "network").selectExpr(
        *NODE_KEY, "credit * factor AS credit", "size"
    )


def _merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.groupBy(*NODE_KEY, "mass").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )


def _dependencies(follow: LinkJoiner, sources: DataFrame) -> DataFrame:
    """Run Brandes's algorithm for a batch of sources: count shortest paths, then accumulate dependencies in reverse.

    This is the join-based equivalent of `compute_local_dependencies`, for networks of any size.
    """
    state_cols = [*NODE_KEY, "mass", "source", "share"]
    neighbor_exprs = [
        "network",
        "neighbor AS node",
        "neighbor_mass AS mass",
        "source",
        "share",
    ]

    def expand_frontier(frontier: DataFrame, recent_levels: DataFrame) -> DataFrame:
        candidates = follow(frontier).selectExpr(
            *neighbor_exprs, "paths", "false AS known"
        )
        grouped = candidates.union(
            recent_levels.selectExpr(*state_cols, "0D", "true")
        ).groupBy(*state_cols)
        totals = grouped.agg(
            F.expr("sum(paths) AS paths"), F.expr("bool_or(known) AS known")
        )
        return totals.filter("NOT known").drop("known")

    def accumulate_dependencies(level: DataFrame, next_level: DataFrame) -> DataFrame:
        contributions = follow(next_level).selectExpr(
            *neighbor_exprs, "0D AS paths", "(mass + dependency) / paths AS claim"
        )
        grouped = contributions.union(level.selectExpr("*", "0D AS claim")).groupBy(
            *state_cols
        )
        totals = grouped.agg(
            F.expr("sum(paths) AS paths"),
            F.expr("sum(paths) * sum(claim) AS dependency"),
        )
        return checkpoint(totals.filter("paths > 0"))

    start, *levels = bfs_levels(
        sources.selectExpr(*NODE_KEY, "mass", "node AS source", "share", "1D AS paths"),
        expand_frontier,
    )
    # No path passes through the deepest level, and a source gets no credit for its own paths.
    accumulated = [level.selectExpr("*", "0D AS dependency") for level in levels[-1:]]
    for level in reversed(levels[:-1]):
        accumulated.insert(0, accumulate_dependencies(level, accumulated[0]))
        release(level)
    key_cols = [*NODE_KEY, "mass"]
    partial_sums = (
        level.selectExpr(
            *key_cols, "share * dependency", "share", f"share * {num_interior}"
        )
        for num_interior, level in enumerate(accumulated)
    )
    return reduce(
        DataFrame.union, partial_sums, start.selectExpr(*key_cols, "0D", "share", "0D")
    ).toDF(*key_cols, *SUM_COLUMNS)


def _prune_leaves(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge leaves into their neighbours until the graph barely shrinks. Return all nodes and the remaining links.

    `mass` counts a node and all nodes merged into it, `squares` sums the squared masses of the merged subtrees,
    and `home` is the core node that it was ultimately merged into (itself, if it was never pruned).
    """
    with scratch(links.sparkSession) as keep:
        core = materialize(
            links.select(*NODE_KEY)
            .distinct()
            .selectExpr("*", "1L AS mass", "0D AS squares")
        )
        groupings, pruned = [], []
        while True:
            degree_one_nodes = (
                links.groupBy(*NODE_KEY)
                .agg(F.expr("IF(count(*) = 1, min(neighbor), NULL) AS group"))
                .dropna()
            )
            # Keep both nodes of an isolated pair.
            prunable = lookup_join(
                degree_one_nodes,
                degree_one_nodes.selectExpr("network", "node AS group"),
                ["network", "group"],
                "anti",
            )
            leaves = materialize(prunable.join(core, NODE_KEY))
            if leaves.count() <= _MIN_PRUNED_FRACTION * core.count():
                break
            remaining = core.join(leaves, NODE_KEY, "anti")
            groupings.append(
                leaves.select(*NODE_KEY, "group").union(
                    remaining.select(*NODE_KEY, "node")
                )
            )
            pruned.append(leaves.select(*core.columns))
            contributions = remaining.union(
                leaves.selectExpr("network", "group", "mass", "pow(mass, 2)")
            )
            core = materialize(
                contributions.groupBy(*NODE_KEY)
                .sum("mass", "squares")
                .toDF(*core.columns)
            )
            links_from_core = lookup_join(links, leaves, NODE_KEY, "anti")
            links = materialize(
                lookup_join(
                    links_from_core,
                    leaves.select(*NODE_KEY).toDF(*NEIGHBOR_KEY),
                    NEIGHBOR_KEY,
                    "anti",
                    links,
                )
            )
        node_to_root = resolve_final_groups(
            groupings or [core.selectExpr(*NODE_KEY, "node AS group")]
        ).withColumnRenamed("group", "home")
        return keep(
            reduce(DataFrame.union, pruned, core).join(node_to_root, NODE_KEY)
        ), keep(links)


def _totals(
    links: DataFrame,
    nodes: DataFrame,
    sources: DataFrame,
    states_per_batch: int,
    links_per_task: int,
) -> DataFrame:
    """Return each node's `SUM_COLUMNS` aggregated over all sources, and the `size` of its component.

    Networks too large for a single task are searched in batches of sources, each released before the next starts.
    """
    with scratch(links.sparkSession) as keep:
        neighbor_masses = nodes.toDF(*NEIGHBOR_KEY, "neighbor_mass")
        links_with_mass = materialize(
            lookup_join(
                links.select(*NODE_KEY, "neighbor"), neighbor_masses, NEIGHBOR_KEY
            )
        )
        dfs_to_count = {
            "n_links": links_with_mass,
            "n_nodes": nodes,
            "n_sources": sources,
        }
        tagged = reduce(
            DataFrame.union,
            (
                dfs_to_count[name].selectExpr("network", f"'{name}' AS part")
                for name in dfs_to_count
            ),
        )
        is_large = F.col("n_links") > links_per_task
        sizes, metrics = materialize_with_metrics(
            tagged.groupBy("network").agg(
                *(
                    F.expr(f"count_if(part = '{name}') AS {name}")
                    for name in dfs_to_count
                )
            ),
            states=F.sum(F.when(is_large, F.expr("double(n_nodes) * n_sources"))),
        )
        totals = materialize(
            _merge_partial_sums(
                compute_local_dependencies(
                    links_with_mass, sources, sizes.filter(~is_large)
                )
            )
        )
        if num_batches := math.ceil((metrics["states"] or 0) / states_per_batch):
            follow = make_link_joiner(links_with_mass)
            pending_sources = materialize(
                lookup_join(sources, sizes.filter(is_large), "network", "semi")
            )
            for batch in range(num_batches):
                with scratch(links.sparkSession) as keep_from_batch:
                    batch_sums = _dependencies(
                        follow,
                        pending_sources.filter(
                            F.pmod(F.xxhash64(*NODE_KEY), num_batches) == batch
                        ),
                    )
                    totals, previous_totals = (
                        keep_from_batch(_merge_partial_sums(totals.union(batch_sums))),
                        totals,
                    )
                release(previous_totals)
        return keep(totals).withColumn("size", F.round("reached"))


def _compute_exact_credits(
    links: DataFrame,
    nodes: DataFrame,
    compute_totals: DependencyTotalsFn,
    states_per_batch: int,
) -> DataFrame:
    """Compute credits from all sources. Each BFS visits every reachable node, so large graphs are split into blocks."""
    source_exprs = "*", "double(mass) AS share"
    if nodes.count() ** 2 <= min(states_per_batch, _MIN_STATES_TO_SPLIT):
        return compute_totals(links, nodes, nodes.selectExpr(*source_exprs)).select(
            *NODE_KEY, "credit", "size"
        )
    links, block_nodes = split_biconnected_components(links, nodes)
    block_totals = compute_totals(
        links, block_nodes, block_nodes.selectExpr(*source_exprs)
    )
    # An articulation point also lies on every path between nodes reached through two different blocks of it.
    branches = block_totals.selectExpr(
        "network.network", "node", "credit", "size", "size - mass AS far"
    )
    credit_expr = "sum(credit) + pow(sum(far), 2) - sum(pow(far, 2)) AS credit"
    # A tree that was pruned down to a single node belongs to no block, so give every node a default row.
    default_rows = nodes.selectExpr(*NODE_KEY, "0D", "mass", "0D")
    return (
        branches.union(default_rows)
        .groupBy(*NODE_KEY)
        .agg(F.expr(credit_expr), F.expr("max(size) AS size"))
    )


def _sample_weighted_sources(
    nodes: DataFrame, core: DataFrame, max_sources: int, seed: int
) -> DataFrame:
    """Select sources, each weighted by the number of nodes it represents (`share`).

    A small core is used in full; otherwise nodes are sampled at random and mapped to their `home` core node.
    `pair_scale` corrects for self-pairs, which are overrepresented in a sample.
    """
    sizes = materialize(
        core.groupBy("network").agg(
            F.expr("sum(mass) AS n"), F.expr(f"count(*) > {max_sources} AS large")
        )
    )
    exact_sources = lookup_join(core, sizes.filter("NOT large"), "network").selectExpr(
        *NODE_KEY, "mass", "double(mass) AS share", "1D AS pair_scale"
    )
    sample_counts = (
        _sample_nodes(nodes, max_sources, seed)
        .groupBy("network", F.col("home").alias("node"))
        .count()
    )
    sampled_sources = core.join(
        sample_counts.join(sizes.filter("large"), "network"), NODE_KEY
    )
    scale_exprs = f"count * n / {max_sources}", f"(1 - 1 / n) / (1 - 1 / {max_sources})"
    return materialize(
        exact_sources.union(sampled_sources.selectExpr(*NODE_KEY, "mass", *scale_exprs))
    )


def betweenness(
    links: DataFrame,
    max_sources: int | None = None,
    seed: int = SEED,
    states_per_batch: int = STATES_PER_BATCH,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Compute each node's `betweenness`: the fraction of shortest paths through it, summed over pairs of other nodes.

    By default the result is exact, computed per block with the sources in batches. If `max_sources` is given, networks
    must be connected, and those with more core nodes than that are estimated from `max_sources` random sources.

    Every path out of a pendant tree passes through its root (`home`). Such trees are therefore
    merged into their root's `mass` first, which removes most of the links of a hub.
    """
    nodes, core_links = _prune_leaves(links)
    core = materialize(nodes.filter("node = home").select(*NODE_KEY, "mass"))
    compute_totals = partial(
        _totals, states_per_batch=states_per_batch, links_per_task=links_per_task
    )
    if max_sources is None:
        credits = _compute_exact_credits(
            core_links, core, compute_totals, states_per_batch
        )
    else:
        sources = _sample_weighted_sources(nodes, core, max_sources, seed)
        credits = _rescale_sampled_credits(
            compute_totals(core_links, core, sources), sources
        )
    with_root_credits = lookup_join(
        nodes,
        materialize(credits.toDF("network", "home", "credit", "size")),
        ["network", "home"],
    )
    # The search counts each pair in both directions. A node also lies on the paths between and out of its pruned subtrees.
    betweenness_expr = "IF(node = home, credit / 2, 0) + (pow(mass - 1, 2) - squares) / 2 + (mass - 1) * (size - mass)"
    return with_root_credits.selectExpr(*NODE_KEY, f"{betweenness_expr} AS betweenness")
