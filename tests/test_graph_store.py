"""Tests for graph exports and the versioned graph store."""

import pytest

from fourleaf.operators.graph.property_graph import PropertyGraph
from fourleaf.plans.graph import money, travel
from fourleaf.sources.graph_store import GraphStore, summarize_edge_changes
from fourleaf.sources.tables import create_small_table
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    read_report,
    write_tables,
)


def build_claim_graph(out_dir, extra_locations=()):
    """Write a synthetic graph with two claims placing Ann at each location (five by default) and chained aliases."""
    locations = {
        10: "Old Town",
        11: "Town",
        12: "City",
        13: "City",
        14: "Nowhere Inn",
        **dict(extra_locations),
    }
    nodes = [
        {"node_id": node_id, "label": "Entity", "name": name}
        for node_id, name in ((1, "Ann"), (2, "Bo"))
    ]
    nodes += [
        {"node_id": node_id, "label": "Location", "name": name}
        for node_id, name in locations.items()
    ]
    edges = [(1, 2, "RELATED_TO", "Flew With")]
    for claim_id, location_id in enumerate([*locations, *locations], 100):
        nodes.append({"node_id": claim_id, "label": "Claim"})
        edges += [
            (claim_id, 1, "ACTOR", None),
            (claim_id, 1, "TARGET", None),
            (claim_id, location_id, "AT_LOCATION", None),
        ]
    aliases = {
        "Old Town": "Town",
        "Town": "City",
        "City": "City",
        "Nowhere Inn": "No Such Place",
    }
    return write_tables(
        out_dir,
        graph_nodes=nodes,
        graph_edges=[
            dict(
                zip(("edge_id", "src", "dst", "edge_type", "action"), (edge_id, *edge))
            )
            for edge_id, edge in enumerate(edges)
        ],
        name_aliases=[
            {"variant": variant, "canonical": name, "label": "Location"}
            for variant, name in aliases.items()
        ],
    )


def test_visit_upsert_is_idempotent_and_reversible(spark, tmp_path):
    input_dir = build_claim_graph(tmp_path)
    store = GraphStore(spark, f"{tmp_path}/store")
    assert_matches_statement(
        travel.visit_network(spark, input_dir, store.path), input_dir, "visit_network"
    )
    initial_graph = store.load()
    assert dict(initial_graph.typed("VISITED").select("dst", "weight").collect()) == {
        11: 2,
        12: 6,
        14: 2,
    }
    assert {row.node_id for row in initial_graph.labelled("Location").collect()} == {
        11,
        12,
        14,
    }
    assert {row.dst for row in initial_graph.typed("AT_LOCATION").collect()} == {
        11,
        12,
        14,
    }
    assert (
        initial_graph.edges.select("edge_id").distinct().count()
        == initial_graph.edges.count()
    )
    assert set(read_report(tmp_path / "store/version-1/export/nodes").node_id) == {
        1,
        11,
        12,
        14,
    }

    (tmp_path / "store/version-2/nodes").mkdir(parents=True)
    travel.visit_network(spark, input_dir, store.path)
    assert_same_rows(store.load().edges.collect(), initial_graph.edges.collect())
    assert_same_rows(store.load().nodes.collect(), initial_graph.nodes.collect())

    files_before = set(tmp_path.glob("store/**/*.parquet"))
    travel.delete_visited_edges(store)
    assert set(tmp_path.glob("store/**/*.parquet")) == files_before
    assert_same_rows(
        store.load().edges.collect(),
        initial_graph.edges.where("edge_type <> 'VISITED'").collect(),
    )


def test_audit_distinguishes_undo_from_rewrite(spark, tmp_path):
    input_dir = build_claim_graph(tmp_path)
    store = GraphStore(spark, f"{tmp_path}/store")
    assert_matches_statement(
        travel.visit_undo_audit(spark, input_dir, store.path),
        input_dir,
        "visit_undo_audit",
    )
    reverted_graph = store.load()
    store.save(reverted_graph)
    assert all(
        row.n_before == row.n_after == row.n_rewritten
        for row in summarize_edge_changes(reverted_graph, store.load()).collect()
    )


def test_drop_edges_handles_special_characters_and_last_edge_type(spark, tmp_path):
    store = GraphStore(spark, str(tmp_path))
    edge_types = ["a/b=c*", "50% é+"]
    with pytest.raises(FileNotFoundError):
        store.drop_edges("VISITED")
    store.save(
        PropertyGraph(
            spark.range(1),
            create_small_table(
                spark, enumerate(edge_types), "edge_id int, edge_type string"
            ),
        )
    )
    for n_dropped, edge_type in enumerate(edge_types, 1):
        store.drop_edges(edge_type)
        assert [row.edge_type for row in store.load().edges.collect()] == edge_types[
            n_dropped:
        ]


def test_rerun_with_new_input_stores_both_endpoints_of_every_visit(spark, tmp_path):
    store = GraphStore(spark, f"{tmp_path}/store")
    travel.visit_network(spark, build_claim_graph(tmp_path), store.path)
    travel.visit_network(
        spark, build_claim_graph(tmp_path, {15: "New Port"}), store.path
    )
    graph = store.load()
    visits = graph.typed("VISITED").collect()
    assert sorted((row.dst, row.weight) for row in visits) == [
        (11, 2),
        (12, 6),
        (14, 2),
        (15, 2),
    ]
    assert {node_id for row in visits for node_id in (row.src, row.dst)} <= {
        row.node_id for row in graph.nodes.collect()
    }
    assert graph.edges.select("edge_id").distinct().count() == graph.edges.count()


def test_cotravel_export_contains_edges_and_their_endpoints(spark, tiny_dir, tmp_path):
    edges = travel.cotravel_network(spark, tiny_dir, str(tmp_path)).toPandas()
    assert sorted(read_report(tmp_path / "edges").edge_id) == sorted(edges.edge_id)
    assert sorted(read_report(tmp_path / "nodes").node_id) == sorted(
        {*edges.src, *edges.dst}
    )


def test_rerun_overwrites_flow_counts(spark, data_dir, tmp_path):
    narrow_vocab_rows = money.money_flow_network(
        spark,
        data_dir,
        str(tmp_path),
        money.MoneyVocabulary(("pa", "transfer", "wire")),
        5,
    ).collect()
    rerun_df = money.money_flow_network(spark, data_dir, str(tmp_path))
    assert set(narrow_vocab_rows) - set(rerun_df.collect())
    assert_matches_statement(rerun_df, data_dir, "money_flow_network")
    high_threshold_df = money.money_flow_network(
        spark, data_dir, str(tmp_path), min_transactions=7
    )
    assert_same_rows(
        high_threshold_df.collect(), rerun_df.where("n_transactions >= 7").collect()
    )
