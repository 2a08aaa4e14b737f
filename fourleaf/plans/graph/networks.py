"""Structural metrics for the co-travel, visit and money networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.operators.graph.communities import louvain_communities
from fourleaf.operators.graph.components import (
    connected_components,
    with_giant_component_flag,
)
from fourleaf.operators.graph.links import NODE_KEY, to_undirected_links
from fourleaf.operators.graph.paths import MAX_SOURCES, betweenness, path_statistics
from fourleaf.operators.joins import lookup_join
from fourleaf.operators.ordering import with_row_number
from fourleaf.plans.graph.money import money_flows
from fourleaf.plans.graph.travel import get_canonical_visits, get_cotravel_edges
from fourleaf.sources.graph_store import load_graph
from fourleaf.sources.tables import load_table
from fourleaf.workspace import checkpoint, materialize


def _load_money_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = money_flows(load_graph(spark, data_dir))
    return flows.selectExpr(
        "'money' AS network", "src", "dst", "n_transactions AS weight"
    )


def _load_network_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three networks as (network, src, dst, weight). Self-loops are dropped; parallel arcs are not merged."""
    graph = load_graph(spark, data_dir)
    visits, _ = get_canonical_visits(graph, load_table(spark, data_dir, "name_aliases"))
    return (
        _load_money_arcs(spark, data_dir)
        .union(get_cotravel_edges(graph).selectExpr("'cotravel'", "src", "dst", "1L"))
        .union(visits.selectExpr("'visits'", "entity_id", "location_id", "weight"))
        .filter("src <> dst")
    )


def _links(arcs: DataFrame) -> DataFrame:
    return materialize(to_undirected_links(arcs))


def _get_giant_component_links(arcs: DataFrame) -> DataFrame:
    links = _links(arcs)
    giant_nodes = materialize(
        with_giant_component_flag(connected_components(links))
        .filter("in_giant")
        .select(*NODE_KEY)
    )
    return materialize(lookup_join(links, giant_nodes, NODE_KEY, "semi"))


def _join_node_attributes(
    spark: SparkSession, data_dir: str, metrics: DataFrame
) -> DataFrame:
    """Join node labels and names to metrics keyed by network and node."""
    nodes = load_table(spark, data_dir, "graph_nodes").selectExpr(
        "node_id AS node", "label", "name"
    )
    metric_cols = [column for column in metrics.columns if column not in NODE_KEY]
    return metrics.join(nodes, "node").selectExpr(
        "network", "node AS node_id", "label", "name", *metric_cols
    )


def network_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's in-degree, out-degree, distinct neighbor count and weighted degree per network."""
    endpoints = _load_network_arcs(spark, data_dir).selectExpr(
        "network",
        "stack(2, src, dst, true, dst, src, false) AS (node, neighbor, outgoing)",
        "weight",
    )
    neighbors = endpoints.groupBy(*NODE_KEY, "neighbor").agg(
        F.expr("bool_or(NOT outgoing) AS arrives"),
        F.expr("bool_or(outgoing) AS leaves"),
        F.expr("sum(weight) AS weight"),
    )
    degrees = neighbors.groupBy(*NODE_KEY).agg(
        F.expr("count_if(arrives) AS in_degree"),
        F.expr("count_if(leaves) AS out_degree"),
        F.expr("count(*) AS degree"),
        F.expr("sum(weight) AS weighted_degree"),
    )
    return _join_node_attributes(spark, data_dir, degrees)


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each network's connected components and flag the giant component."""
    return with_giant_component_flag(
        connected_components(_links(_load_network_arcs(spark, data_dir)))
    ).withColumnRenamed("node", "node_id")


def network_path_statistics(
    spark: SparkSession, data_dir: str, max_sources: int = MAX_SOURCES
) -> DataFrame:
    """Compute the size, mean degree, diameter and mean path length of each network's giant component."""
    return path_statistics(
        _get_giant_component_links(_load_network_arcs(spark, data_dir)), max_sources
    )


def network_brokers(
    spark: SparkSession, data_dir: str, max_sources: int = MAX_SOURCES
) -> DataFrame:
    """Rank entities and locations in the giant co-travel and visit components by betweenness centrality."""
    links = _get_giant_component_links(
        _load_network_arcs(spark, data_dir).filter("network <> 'money'")
    )
    scores = checkpoint(
        _join_node_attributes(spark, data_dir, betweenness(links, max_sources))
    )
    ranked = with_row_number(
        scores, ["network", "label"], [F.round("betweenness", 6).desc(), "node_id"]
    )
    return ranked.selectExpr(*scores.columns, "int(position) AS rank")


def money_flow_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact betweenness centrality of each entity in the recurring money flow network."""
    scores = betweenness(_links(_load_money_arcs(spark, data_dir)))
    return _join_node_attributes(spark, data_dir, scores).select(
        "node_id", "name", "betweenness"
    )


def network_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's Louvain communities, identified by minimum node ID, and its modularity."""
    return louvain_communities(
        _links(_load_network_arcs(spark, data_dir))
    ).withColumnRenamed("node", "node_id")
