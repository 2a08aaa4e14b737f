"""Exploratory profiling of an extracted graph: schema, vocabulary and duplicate names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.functions.text import contains_any
from fourleaf.operators.graph.property_graph import PropertyGraph, edge_endpoints
from fourleaf.operators.joins import lookup_join, substring_join
from fourleaf.operators.ordering import top_k
from fourleaf.plans.graph.patterns import (
    RELATED_TO,
    get_claim_edges,
    count_claims_by_entity_and_place,
)
from fourleaf.sources.graph_store import load_graph
from fourleaf.sources.tables import load_table, create_small_table, get_table_path
from fourleaf.workspace import materialize

# Substrings that flag an action phrase or tag as travel-related.
TRAVEL_ACTION_WORDS = (
    "flew",
    "flight",
    "travel",
    "board",
    "plane",
    "jet",
    "aircraft",
    "pilot",
)
TRAVEL_TAG_WORDS = ("travel", "flight", "aviation", "air", "jet")

_STRUCTURAL_COLUMNS = {"node_id", "label", "edge_id", "src", "dst", "edge_type"}


def _non_null_property_names(df: DataFrame) -> Column:
    names = (
        F.when(df[name].isNotNull(), name)
        for name in sorted(set(df.columns) - _STRUCTURAL_COLUMNS)
    )
    return F.array_compact(F.array(*names).cast("array<string>")).alias("present")


def schema_inventory(graph: PropertyGraph) -> DataFrame:
    """Count nodes by label and edges by (source label, edge type, target label), listing non-null properties."""
    edges = graph.edges.select(
        "src", "dst", "edge_type", _non_null_property_names(graph.edges)
    )
    for endpoint in ("src", "dst"):
        labels = graph.nodes.selectExpr(
            f"node_id AS {endpoint}", f"label AS {endpoint}_label"
        )
        edges = lookup_join(edges, labels, endpoint, "left", keys_like=graph.edges)
    nodes = graph.nodes.select("label", _non_null_property_names(graph.nodes))
    pattern_expr = (
        "concat_ws('>', coalesce(src_label, '?'), edge_type, coalesce(dst_label, '?'))"
    )
    properties = F.expr("sort_array(array_distinct(flatten(collect_list(present))))")
    return (
        nodes.selectExpr("'node' AS kind", "label AS pattern", "present")
        .union(edges.selectExpr("'edge'", pattern_expr, "present"))
        .groupBy("kind", "pattern", "present")
        .count()
        .groupBy("kind", "pattern")
        .agg(F.sum("count").alias("n"), properties.alias("properties"))
    )


def _get_watched_place_terms(aliases: DataFrame) -> DataFrame:
    return (
        aliases.filter("label = 'Location'")
        .selectExpr("label AS term_label", "lower(canonical) AS term")
        .distinct()
    )


def _match_node_names(nodes: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each node to the terms that share its label and are substrings of its lowercased name."""
    names = nodes.selectExpr("node_id", "label", "name", "lower(name) AS text")
    return substring_join(names, "text", terms, "term").filter("label = term_label")


def graph_schema_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the structure of a schemaless graph, including file columns not in the declared schema."""
    tables = (
        spark.read.parquet(get_table_path(data_dir, name))
        for name in ("graph_nodes", "graph_edges")
    )
    return schema_inventory(PropertyGraph(*tables))


def travel_action_vocabulary(
    spark: SparkSession, data_dir: str, k: int = 50
) -> DataFrame:
    """Return the `k` most frequent travel-related action phrases, used to choose the co-travel filter."""
    relations = load_table(spark, data_dir, "graph_edges").filter(
        F.col("edge_type") == RELATED_TO
    )
    action_counts = (
        relations.filter(contains_any(F.lower("action"), TRAVEL_ACTION_WORDS))
        .groupBy("action")
        .count()
    )
    return top_k(action_counts, [], [F.desc("count"), "action"], k).selectExpr(
        "rank", "action", "count AS n"
    )


def node_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find travel-related tags and locations whose name contains a watchlist place, with the matched terms."""
    tag_terms = create_small_table(
        spark,
        [("Tag", word) for word in TRAVEL_TAG_WORDS],
        "term_label string, term string",
    )
    terms = tag_terms.union(
        _get_watched_place_terms(load_table(spark, data_dir, "name_aliases"))
    )
    nodes = load_table(spark, data_dir, "graph_nodes").filter(
        "label IN ('Tag', 'Location')"
    )
    matches = _match_node_names(nodes, terms)
    return matches.groupBy("node_id", "label", "name").agg(
        F.expr("sort_array(collect_set(term)) AS terms")
    )


def top_locations(
    spark: SparkSession, data_dir: str, k: int = 50, min_claims: int = 5
) -> DataFrame:
    """Return the top `k` locations by claim count, which helps spot duplicates with variant names."""
    graph = load_graph(spark, data_dir)
    counts = (
        get_claim_edges(graph, "AT_LOCATION", "node_id")
        .groupBy("node_id")
        .count()
        .filter(F.col("count") >= min_claims)
    )
    places = counts.join(graph.labelled("Location", name_as="name"), "node_id")
    return top_k(places, [], [F.desc("count"), "node_id"], k).selectExpr(
        "rank", "node_id", "name", "count AS n_claims"
    )


def entity_variant_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count relations per name variant to show how a person's edges are split across duplicate nodes."""
    graph = load_graph(spark, data_dir)
    aliases = load_table(spark, data_dir, "name_aliases").filter("label = 'Entity'")
    name_variants = aliases.selectExpr(
        "canonical", "explode(array(lower(canonical), lower(variant))) AS text"
    ).distinct()
    entities = graph.labelled("Entity", name_as="name").withColumn(
        "text", F.lower("name")
    )
    matched_entities = materialize(
        lookup_join(entities, name_variants, "text").drop("text")
    )
    relations = lookup_join(
        edge_endpoints(graph.typed(RELATED_TO)), matched_entities, "node_id"
    )
    return relations.groupBy("canonical", "node_id", "name").agg(
        F.count("*").alias("n_edges")
    )


def place_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims per entity at each location whose name contains a watchlist place."""
    graph = load_graph(spark, data_dir)
    terms = _get_watched_place_terms(load_table(spark, data_dir, "name_aliases"))
    matches = _match_node_names(graph.nodes.filter("label = 'Location'"), terms)
    places = materialize(
        matches.selectExpr("node_id AS location_id", "name AS location_name").distinct()
    )
    entities = graph.labelled("Entity", "entity_id", "entity_name")
    return count_claims_by_entity_and_place(graph, entities, places).withColumnRenamed(
        "count", "mentions"
    )


def claim_cluster_sizes(
    spark: SparkSession, data_dir: str, num_examples: int = 5
) -> DataFrame:
    """Return the size of each topic cluster and the actions of its first `num_examples` claims by ID."""
    graph = load_graph(spark, data_dir)
    claims = graph.nodes.filter("label = 'Claim'").selectExpr(
        "node_id AS claim", "action"
    )
    edges = graph.typed("IN_CLUSTER").selectExpr("src AS claim", "dst AS node_id")
    cluster_claims = materialize(lookup_join(edges, claims, "claim"))
    sizes = cluster_claims.groupBy("node_id").agg(F.count("*").alias("n_claims"))
    samples = (
        top_k(cluster_claims.dropna().distinct(), ["node_id"], ["claim"], num_examples)
        .groupBy("node_id")
        .agg(
            F.expr("sort_array(collect_list(struct(claim, action))).action AS examples")
        )
    )
    clusters = (
        graph.nodes.filter("label = 'Cluster'")
        .select("node_id", "cluster_id")
        .join(sizes, "node_id")
    )
    return clusters.join(samples, "node_id", "left").withColumn(
        "examples", F.coalesce("examples", F.array())
    )
