"""Parallel Louvain community detection with synchronous node updates.

Nodes move to the neighbouring community with the highest modularity gain. After convergence, the
communities are contracted into the nodes of a smaller graph and the process repeats. Simultaneous moves
can oscillate, so only a seeded random subset of the nodes may move in each sweep.
(Blondel, Guillaume, Lambiotte and Lefebvre, "Fast unfolding of communities in large networks", 2008.)
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.operators.graph.links import (
    NEIGHBOR_KEY,
    NODE_KEY,
    contract_graph,
    resolve_final_groups,
)
from fourleaf.operators.joins import lookup_join, iterative_lookup_join
from fourleaf.operators.ordering import top_k
from fourleaf.operators.splits import SEED
from fourleaf.workspace import materialize, scratch

ATTEMPTS = 3
MIN_GAIN = 0.004

_MOVE_PERCENT = 70
# If a sweep leaves at least this fraction of the previous potential gain, its moves are mostly oscillating.
_CONVERGENCE_RATIO = 0.6


def _run_move_sweep(
    links: DataFrame, state: DataFrame, sweep_seed: str, uphill_only: bool
) -> tuple[DataFrame, dict[str, float]]:
    """Run one sweep of `group` updates. Return the new state and the summed gain of all best moves per network."""
    volumes = state.groupBy("network", F.col("group").alias("target")).agg(
        F.sum("degree").alias("volume")
    )
    current_groups = state.selectExpr(*NODE_KEY, "group AS target")
    group_weights = (
        iterative_lookup_join(
            links.filter("node <> neighbor"),
            current_groups.toDF(*NEIGHBOR_KEY, "target"),
            NEIGHBOR_KEY,
        )
        .select(*NODE_KEY, "target", "weight")
        .union(current_groups.withColumn("weight", F.lit(0)))
        .groupBy(*NODE_KEY, "target")
        .agg(F.sum("weight").alias("weight"))
    )
    targets = iterative_lookup_join(
        group_weights, volumes, ["network", "target"], keys_like=current_groups
    )
    candidates = iterative_lookup_join(targets, state, NODE_KEY, keys_like=links)
    score_expr = (
        "(weight - (volume - IF(target = group, degree, 0)) * (degree / total))"
    )
    best_moves = candidates.groupBy(*NODE_KEY, "group", "degree", "total").agg(
        F.expr(
            f"max(struct({score_expr} AS worth, xxhash64('{sweep_seed}', network, target) AS lot, target, volume)) AS best"
        ),
        F.expr(
            f"2 * (max({score_expr}) - max(IF(target = group, {score_expr}, NULL))) / total AS gain"
        ),
    )
    should_move = f"gain > 1e-15 AND pmod(xxhash64('coin', '{sweep_seed}', network, node), 100) < {_MOVE_PERCENT}"
    if uphill_only:
        # Only move towards a higher (volume, hash), so that two singleton communities cannot just swap nodes.
        should_move += f" AND (best.volume, best.lot) > (degree, xxhash64('{sweep_seed}', network, group))"
    updated = best_moves.selectExpr(
        *NODE_KEY,
        f"IF({should_move}, best.target, group) AS group",
        "degree",
        "total",
        "gain",
    )
    state = materialize(updated)
    return state, dict(
        zip(*state.groupBy("network").sum("gain").toArrow().to_pydict().values())
    )


def _filter_networks(df: DataFrame, networks: Collection[str]) -> DataFrame:
    return df.filter(F.col("network").isin(*networks))


def _sweep_until_converged(
    links: DataFrame,
    state: DataFrame,
    level_seed: str,
    from_singletons: bool,
    min_gain: float,
) -> tuple[DataFrame, list[str]]:
    """Sweep each network until its potential gain falls below `min_gain` or stops decreasing fast enough.

    Return the group assignments and the networks whose potential gain reached `min_gain` in the first sweep.
    """
    state, gains = _run_move_sweep(
        links, state, level_seed, uphill_only=from_singletons
    )
    active = improvable = [
        network for network, gain in gains.items() if gain >= min_gain
    ]
    converged = [_filter_networks(state, gains.keys() - active)]
    while active:
        previous_gains = gains
        state, gains = _run_move_sweep(
            _filter_networks(links, active),
            _filter_networks(state, active).drop("gain"),
            f"{level_seed}:{len(converged)}",
            False,
        )
        active = [
            network
            for network, gain in gains.items()
            if min_gain <= gain < _CONVERGENCE_RATIO * previous_gains[network]
            or len(converged) == 1
        ]
        converged.append(_filter_networks(state, gains.keys() - active))
    return reduce(DataFrame.union, converged).select(*NODE_KEY, "group"), improvable


def _init_singleton_communities(
    links: DataFrame, total_weights: DataFrame
) -> DataFrame:
    degrees = links.groupBy(*NODE_KEY).agg(F.sum("weight").alias("degree"))
    return materialize(
        lookup_join(degrees, total_weights, "network", keys_like=links).withColumn(
            "group", F.col("node")
        )
    )


def _run_louvain(
    links: DataFrame, total_weights: DataFrame, min_gain: float, seed: int
) -> DataFrame:
    """Return each node's `group`, alternating local moves and contraction until the gain is below `min_gain`."""
    groupings, coarse_links = [], links
    for level in count():
        with scratch(links.sparkSession) as keep:
            groups, improvable = _sweep_until_converged(
                coarse_links,
                _init_singleton_communities(coarse_links, total_weights),
                f"{seed}:{level}",
                True,
                min_gain,
            )
            groupings.append(keep(groups))
            if not improvable:
                break
            coarse_links = keep(
                contract_graph(
                    _filter_networks(coarse_links, improvable), groupings[-1]
                )
            )

    # Refine on the original graph to correct early assignments that contraction had locked in.
    state = materialize(
        _init_singleton_communities(links, total_weights)
        .drop("group")
        .join(resolve_final_groups(groupings), NODE_KEY)
    )
    return materialize(
        _sweep_until_converged(links, state, f"{seed}:final", False, min_gain)[0]
    )


def modularity(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each network's `modularity` for the (network, node, group) assignments in `groups`."""
    communities = (
        contract_graph(links, groups)
        .groupBy(*NODE_KEY)
        .agg(
            F.expr("sum(IF(node = neighbor, weight, 0)) AS inside"),
            F.expr("double(sum(weight)) AS volume"),
        )
    )
    return communities.groupBy("network").agg(
        F.expr(
            "sum(inside) / sum(volume) - sum(volume * volume) / pow(sum(volume), 2) AS modularity"
        )
    )


def louvain_communities(
    links: DataFrame,
    attempts: int = ATTEMPTS,
    min_gain: float = MIN_GAIN,
    seed: int = SEED,
) -> DataFrame:
    """Return each node's `community`, labelled by its minimum node id, and its network's `modularity`.

    Each network gets the best of `attempts` parallel runs, each of which continues until its total potential modularity
    gain is below `min_gain`. A network's result depends neither on its size nor on the other networks.
    """
    attempt_expr = f"explode(transform(sequence(1, {attempts}), n -> n || ':' || network)) AS attempt"
    with scratch(links.sparkSession) as keep:
        runs = materialize(
            links.groupBy("network")
            .agg(F.sum("weight").alias("total"))
            .selectExpr("*", attempt_expr)
        )
        replicated_links = materialize(
            links.selectExpr(
                attempt_expr, "node", "neighbor", "weight"
            ).withColumnRenamed("attempt", "network")
        )
        groups = _run_louvain(
            replicated_links,
            runs.selectExpr("attempt AS network", "total"),
            min_gain,
            seed,
        )

        scores = (
            modularity(replicated_links, groups)
            .withColumnRenamed("network", "attempt")
            .join(runs, "attempt")
        )
        best_runs = materialize(
            top_k(scores, ["network"], [F.round("modularity", 12).desc(), "attempt"], 1)
        )
        community_ids = groups.groupBy("network", "group").agg(
            F.min("node").alias("community")
        )
        labelled = iterative_lookup_join(
            groups, community_ids, ["network", "group"]
        ).withColumnRenamed("network", "attempt")
        return keep(
            lookup_join(labelled, best_runs, "attempt").select(
                *NODE_KEY, "community", "modularity"
            )
        )
