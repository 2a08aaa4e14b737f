"""Test connected components, shortest paths, betweenness and communities against pure Python references."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from fourleaf.operators.graph import paths
from fourleaf.operators.graph.communities import louvain_communities
from fourleaf.operators.graph.components import connected_components
from fourleaf.operators.graph.cuts import split_biconnected_components
from fourleaf.operators.graph.links import contract_graph, to_undirected_links
from fourleaf.operators.graph.paths import betweenness, path_statistics
from fourleaf.plans.graph import networks
from fourleaf.sources.tables import create_small_table
from fourleaf.workspace import map_concurrently, materialize, run_concurrently
from tests.support import (
    assert_same_rows,
    run_jobs_concurrently,
    run_statement,
    list_stored_files,
)


def build_adjacency(arcs):
    graph = defaultdict(Counter)
    for src, dst, weight in arcs:
        if src != dst:
            graph[src][dst] += weight
            graph[dst][src] += weight
    return dict(graph)


def search(graph, source):
    """Run a breadth-first search and return the distance and shortest-path count for each reachable node."""
    distance = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for node in queue:
        for neighbor in graph[node]:
            if neighbor not in distance:
                distance[neighbor] = distance[node] + 1
                queue.append(neighbor)
            if distance[neighbor] == distance[node] + 1:
                path_counts[neighbor] += path_counts[node]
    return distance, path_counts


def giant(graph):
    return {
        node: graph[node]
        for node in max((search(graph, node)[0] for node in sorted(graph)), key=len)
    }


def shortest_path_lengths(graph):
    return [
        distance
        for source in graph
        for distance in search(graph, source)[0].values()
        if distance
    ]


def reference_betweenness(graph):
    bfs_results = {node: search(graph, node) for node in graph}
    scores = dict.fromkeys(graph, 0.0)
    for src, dst in combinations(graph, 2):
        (src_distance, src_counts), (dst_distance, dst_counts) = (
            bfs_results[src],
            bfs_results[dst],
        )
        for node in src_distance.keys() & dst_distance.keys() - {src, dst}:
            if src_distance[node] + dst_distance[node] == src_distance[dst]:
                scores[node] += src_counts[node] * dst_counts[node] / src_counts[dst]
    return scores


def contract_communities(graph, community):
    contracted = defaultdict(Counter)
    for node, neighbors in graph.items():
        for neighbor, weight in neighbors.items():
            contracted[community[node]][community[neighbor]] += weight
    return contracted


def reference_modularity(contracted):
    total = sum(links.total() for links in contracted.values())
    return sum(
        links[node] / total - (links.total() / total) ** 2
        for node, links in contracted.items()
    )


def sequential_louvain(graph):
    """Return the modularity reached by sequential Louvain: move nodes one at a time and contract until convergence."""
    community = {node: node for node in graph}
    volume = {node: links.total() for node, links in graph.items()}
    total, previous = sum(volume.values()), None
    while community != previous:
        previous = dict(community)
        for node, links in graph.items():
            volume[community[node]] -= links.total()
            weight_to = Counter({community[node]: 1e-9})
            for neighbor in links.keys() - {node}:
                weight_to[community[neighbor]] += links[neighbor]
            community[node] = max(
                weight_to,
                key=lambda target: weight_to[target]
                - volume[target] * links.total() / total,
            )
            volume[community[node]] += links.total()
    contracted = contract_communities(graph, community)
    return (
        reference_modularity(contracted)
        if len(contracted) == len(graph)
        else sequential_louvain(contracted)
    )


def build_links(spark, **edge_lists):
    arcs = [
        (network, src, dst, 1)
        for network, edges in edge_lists.items()
        for src, dst in edges
    ]
    return materialize(
        to_undirected_links(
            create_small_table(
                spark, arcs, "network string, src bigint, dst bigint, weight bigint"
            )
        )
    )


def build_unweighted_adjacency(edges):
    return build_adjacency((*edge, 1) for edge in edges)


@pytest.fixture(scope="module")
def graphs(data_dir):
    arcs = run_statement(data_dir, "network_arcs")
    return {
        network: build_adjacency(
            (arc["src"], arc["dst"], arc["weight"])
            for arc in arcs
            if arc["network"] == network
        )
        for network in ("cotravel", "visits", "money")
    }


@pytest.fixture(scope="module")
def results(spark, data_dir):
    jobs = (
        networks.network_communities,
        networks.network_brokers,
        networks.network_path_statistics,
        networks.money_flow_betweenness,
    )
    return run_jobs_concurrently(spark, data_dir, {job.__name__: job for job in jobs})


def test_path_statistics_are_exact_for_small_networks(results, graphs):
    expected = []
    for network, graph in graphs.items():
        component = giant(graph)
        lengths = shortest_path_lengths(component)
        degree_sum = sum(map(len, component.values()))
        expected.append(
            (
                network,
                len(component),
                degree_sum // 2,
                degree_sum / len(component),
                max(lengths),
                sum(lengths) / len(lengths),
            )
        )
    assert_same_rows(
        results["network_path_statistics"].itertuples(index=False), expected
    )


def test_brokers_are_exact_for_small_networks(results, graphs):
    brokers = results["network_brokers"]
    expected = [
        (name, *score)
        for name in ("cotravel", "visits")
        for score in reference_betweenness(giant(graphs[name])).items()
    ]
    assert_same_rows(
        brokers[["network", "node_id", "betweenness"]].itertuples(index=False), expected
    )
    ordered = brokers.round(6).sort_values(
        ["betweenness", "node_id"], ascending=[False, True]
    )
    assert (
        ordered.groupby(["network", "label"]).cumcount() + 1 == ordered["rank"]
    ).all()


def test_money_betweenness_covers_all_components(results, graphs):
    scores = results["money_flow_betweenness"][["node_id", "betweenness"]]
    assert_same_rows(
        scores.itertuples(index=False), reference_betweenness(graphs["money"]).items()
    )


def test_community_modularity_is_close_to_sequential_louvain(results, graphs):
    for network, graph in graphs.items():
        rows = results["network_communities"].query("network == @network")
        assert sorted(rows.node_id) == sorted(graph)
        assert (
            rows.groupby("community").node_id.transform("min") == rows.community
        ).all()
        assert all(
            row.community in search(graph, row.node_id)[0] for row in rows.itertuples()
        )
        (modularity,) = set(rows.modularity)
        assert modularity == pytest.approx(
            reference_modularity(
                contract_communities(graph, dict(zip(rows.node_id, rows.community)))
            )
        )
        assert modularity > sequential_louvain(graph) - 0.03


def test_long_chain_is_one_connected_component(cluster):
    chain = random.Random(1).sample(range(-150, 150), 300)
    links = build_links(
        cluster, chain=[*pairwise(chain), (900, 901), (7, 7)], pair=[(5, 900)]
    )
    actual = connected_components(links, links_per_block=20).collect()
    expected = [("chain", node, -150, 300) for node in chain] + [
        ("chain", 900, 900, 2),
        ("chain", 901, 900, 2),
    ]
    assert_same_rows(actual, [*expected, ("pair", 5, 5, 2), ("pair", 900, 5, 2)])


def test_in_task_and_join_based_betweenness_on_edge_case_topologies(cluster):
    topologies = {
        "star": [(0, leaf) for leaf in range(1, 30)] + [(40, 41)],
        "tree": [(node, node // 2) for node in range(1, 24)],
        "ring with a tree": [(node, node // 3) for node in range(1, 30)]
        + [(0, 40), (40, 41), (41, 42), (42, 0)],
        "kite": [
            (1, 2),
            (2, 1),
            (1, 3),
            (2, 4),
            (3, 4),
            (4, 5),
            (5, 6),
            (5, 7),
            (1, 8),
            (20, 21),
            (21, 22),
            (22, 20),
        ],
    }
    actual = betweenness(
        build_links(cluster, **topologies), states_per_batch=50, links_per_task=6
    ).collect()
    assert_same_rows(
        actual,
        [
            (name, *score)
            for name, edges in topologies.items()
            for score in reference_betweenness(
                build_unweighted_adjacency(edges)
            ).items()
        ],
    )


def test_large_networks_clean_up_batch_files_and_small_networks_skip_batching(
    spark, monkeypatch
):
    def dependencies_spy(follow, sources):
        file_counts.append(len(list_stored_files(spark) - files_before))
        return original_dependencies(follow, sources)

    wheel = [(0, spoke) for spoke in range(1, 13)] + list(pairwise([*range(1, 13), 1]))
    links = build_links(spark, wheel=wheel)
    original_dependencies = paths._dependencies
    file_counts = []
    monkeypatch.setattr(paths, "_dependencies", dependencies_spy)
    in_task_rows = betweenness(links, max_sources=9).collect()
    assert not file_counts
    files_before = list_stored_files(spark)
    assert_same_rows(
        betweenness(
            links, max_sources=9, states_per_batch=40, links_per_task=0
        ).collect(),
        in_task_rows,
    )
    assert len(file_counts) == 3 and file_counts[2] <= file_counts[1]


def test_biconnected_components_split_at_articulation_points_and_accumulate_mass(spark):
    # A 5-cycle and a triangle share node 3, and a bridge connects the triangle to a 4-cycle.
    links = build_links(
        spark, beads=pairwise([3, 4, 5, 1, 2, 3, 6, 7, 3, 7, 8, 9, 10, 11, 8])
    )
    block_links, members = split_biconnected_components(
        links, links.selectExpr("network", "node", "1L AS mass").distinct()
    )
    masses = defaultdict(dict)
    for block, node, mass in members.collect():
        masses[block][node] = mass
    assert sorted(masses.values(), key=sorted) == [
        {1: 1, 2: 1, 3: 7, 4: 1, 5: 1},
        {3: 5, 6: 1, 7: 5},
        {7: 7, 8: 4},
        {8: 8, 9: 1, 10: 1, 11: 1},
    ]
    rows = block_links.collect()
    assert len(rows) == links.count() and all(
        set(endpoints) <= masses[block].keys() for block, *endpoints in rows
    )


def test_betweenness_is_exact_across_articulation_points(spark):
    rng = random.Random(4)
    topologies = {
        "windmill": [(0, node) for node in range(1, 41)]
        + [(node, node + 1) for node in range(1, 41, 2)]
    }
    for i in range(30):
        node_ids = rng.sample(range(-50, 50), 13)
        cycles = [
            [rng.choice(node_ids[:start]), *node_ids[start : start + 3]]
            for start in range(1, 13, 3)
        ]
        edges = [
            edge
            for cycle in cycles
            for edge in pairwise([*cycle, cycle[0]])
            if rng.random() < 0.9
        ]
        topologies[f"rings {i}"] = [*edges, rng.sample(node_ids, 2)]
    actual = betweenness(
        build_links(spark, **topologies), states_per_batch=10_000
    ).collect()
    assert_same_rows(
        actual,
        [
            (name, *score)
            for name, edges in topologies.items()
            for score in reference_betweenness(
                build_unweighted_adjacency(edges)
            ).items()
        ],
    )


def test_source_sampling_estimates_are_within_tolerance(spark):
    rng = random.Random(2)
    edges = [
        (node, rng.randrange(min(node, 12)))
        for node in range(1, 150)
        for _ in range(1 + node % 2)
    ]
    edges += [*pairwise([0, *range(200, 205)]), *pairwise([0, *range(300, 305)])]
    links = build_links(spark, hubs=edges)
    graph = build_unweighted_adjacency(edges)

    (stats,), lengths = path_statistics(
        links, max_sources=5
    ).collect(), shortest_path_lengths(graph)
    assert stats.diameter == max(lengths) and stats.avg_path_length == pytest.approx(
        sum(lengths) / len(lengths), rel=0.2
    )
    assert path_statistics(
        links, max_sources=64
    ).first().avg_path_length == pytest.approx(sum(lengths) / len(lengths), rel=0.05)
    estimates = {
        row.node: row.betweenness
        for row in betweenness(links, max_sources=100).collect()
    }
    exact = reference_betweenness(graph)
    assert sum(estimates.values()) == pytest.approx(sum(exact.values()), rel=0.1)
    for node, score in exact.items():
        assert estimates[node] == pytest.approx(
            score, abs=0.05 * 159 * 158 / 2 if score else 0
        )


def sum_tree_distances(parents):
    """Return the sum of all pairwise distances in a tree rooted at node 0. Parents must precede their children."""
    subtree_sizes = [1] * (len(parents) + 1)
    for node, parent in reversed(list(enumerate(parents, 1))):
        subtree_sizes[parent] += subtree_sizes[node]
    return sum(size * (subtree_sizes[0] - size) for size in subtree_sizes)


def test_error_bounds_hold_for_hub_with_long_chain_regardless_of_node_ids(spark):
    parents = list(range(40)) + [0] * 5000
    # Each extra edge joins two leaves of the hub, which prevents them from being pruned and reduces their distance by 1.
    leaf_edges = {
        "small core": [],
        "large core": [(leaf, leaf + 1) for leaf in range(41, 641, 2)],
    }
    relabeled_graphs = {
        f"{name}:{n}": [
            (100_000 * n + a, 100_000 * n + b)
            for a, b in [*enumerate(parents, 1), *extra_edges]
        ]
        for name, extra_edges in leaf_edges.items()
        for n in range(12)
    }
    links = build_links(spark, **relabeled_graphs)
    stats, betweenness_totals = run_concurrently(
        spark,
        lambda: path_statistics(links).collect(),
        lambda: dict(
            betweenness(links, max_sources=512)
            .groupBy("network")
            .sum("betweenness")
            .collect()
        ),
    )
    assert len(stats) == 24
    for row in stats:
        distance_sum = sum_tree_distances(parents) - len(
            leaf_edges[row.network.partition(":")[0]]
        )
        n_pairs = 5041 * 5040 / 2
        assert row.avg_path_length == pytest.approx(distance_sum / n_pairs, rel=0.01)
        assert betweenness_totals[row.network] == pytest.approx(
            distance_sum - n_pairs, rel=0.02
        )


def test_louvain_handles_large_and_small_networks_independently(spark):
    rng = random.Random(3)
    large = [(n, n - n % 40 + rng.randrange(40)) for n in range(3000) for _ in range(2)]
    large += [(n, rng.randrange(3000)) for n in range(3000)]
    ring = list(pairwise([*range(30), 0]))
    combined_df, ring_only_df = map_concurrently(
        spark,
        lambda edge_lists: louvain_communities(build_links(spark, **edge_lists)),
        [{"large": large, "ring": ring}, {"ring": ring}],
    )
    assert (
        combined_df.filter("network = 'large'").first().modularity
        > sequential_louvain(build_unweighted_adjacency(large)) - 0.03
    )
    assert_same_rows(
        combined_df.filter("network = 'ring'").collect(), ring_only_df.collect()
    )


def test_contract_graph_does_not_broadcast_large_group_mapping(spark):
    nodes = spark.range(120_000).selectExpr(
        "'ring' AS network", "xxhash64(id) AS node", "id"
    )
    links = materialize(
        nodes.selectExpr(
            "network", "node", "xxhash64((id + 1) % 120000) AS neighbor", "1 AS weight"
        )
    )
    contracted_df = contract_graph(
        links, materialize(nodes.selectExpr("network", "node", "id % 2 AS group"))
    )
    assert_same_rows(
        contracted_df.collect(), [("ring", 0, 1, 60_000), ("ring", 1, 0, 60_000)]
    )
    assert (
        "Broadcast" not in contracted_df._jdf.queryExecution().executedPlan().toString()
    )
