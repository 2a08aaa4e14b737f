"""Co-travel relationships between entities, and the locations those entities visited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.functions.text import contains_any
from fourleaf.operators.graph.property_graph import PropertyGraph
from fourleaf.operators.joins import lookup_join
from fourleaf.operators.ordering import with_row_number
from fourleaf.plans.graph.patterns import (
    ENDPOINT_COLUMNS,
    RELATED_TO,
    filter_entity_edges,
    count_claims_by_entity_and_place,
)
from fourleaf.sources.graph_store import (
    GraphStore,
    summarize_edge_changes,
    export_graph,
    load_graph,
)
from fourleaf.sources.tables import load_table
from fourleaf.workspace import materialize, generate_folder_path, run_concurrently

# Actions that indicate co-travel, keywords that identify an entity as a vehicle or carrier,
# and location names that are too generic to count as a visit.
COTRAVEL_ACTIONS = ("flew with", "flew on", "traveled with")
VEHICLE_WORDS = ("jet", "plane", "aircraft", "airline", "boeing", "gulfstream")
VAGUE_PLACES = (
    "unspecified",
    "email",
    "united states",
    "europe",
    "florida",
    "washington",
)

VISITED = "VISITED"
MIN_CLAIMS_PER_VISIT = 2


def get_cotravel_edges(graph: PropertyGraph) -> DataFrame:
    """Return the co-travel edges between named entities, excluding vehicles."""
    edges = filter_entity_edges(
        graph, graph.typed(RELATED_TO).filter(F.lower("action").isin(*COTRAVEL_ACTIONS))
    )
    for name_col in ("src_name", "dst_name"):
        edges = edges.dropna(subset=name_col).filter(
            ~contains_any(F.lower(name_col), VEHICLE_WORDS)
        )
    return edges.select("edge_id", *ENDPOINT_COLUMNS, "action", "doc_id", "claim_id")


def get_cotraveller_visits(
    graph: PropertyGraph,
    cotravel_edges: DataFrame,
    min_claims: int = MIN_CLAIMS_PER_VISIT,
) -> DataFrame:
    """Return the locations each co-traveller visited, with the number of supporting claims as `weight`."""
    travellers = cotravel_edges.selectExpr(
        "stack(2, src, src_name, dst, dst_name) AS (entity_id, entity_name)"
    ).distinct()
    is_specific = ~F.lower("location_name").isin(*VAGUE_PLACES)
    locations = graph.labelled("Location", "location_id", "location_name").filter(
        is_specific
    )
    return count_claims_by_entity_and_place(
        graph, materialize(travellers), locations, min_claims
    ).withColumnRenamed("count", "weight")


def build_place_mapping(graph: PropertyGraph, aliases: DataFrame) -> DataFrame:
    """Map the `location_id` of each location variant to its `canonical_id` and `canonical` name."""
    locations = graph.labelled("Location", "canonical_id", "canonical")
    canonical_lookup = (
        lookup_join(locations, aliases.filter("label = 'Location'"), "canonical")
        .groupBy("variant", "canonical")
        .agg(F.min("canonical_id").alias("canonical_id"))
    )
    variants = lookup_join(
        graph.labelled("Location", "location_id", "variant"),
        materialize(canonical_lookup),
        "variant",
    )
    return materialize(variants.filter("location_id <> canonical_id").drop("variant"))


def merge_places(visits: DataFrame, place_mapping: DataFrame) -> DataFrame:
    """Replace location variants with their canonical locations and sum the visit weights."""
    return (
        lookup_join(visits, place_mapping, "location_id", "left")
        .groupBy(
            "entity_id",
            "entity_name",
            F.coalesce("canonical_id", "location_id").alias("location_id"),
            F.coalesce("canonical", "location_name").alias("location_name"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def get_canonical_visits(
    graph: PropertyGraph, aliases: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the co-traveller visits with canonicalized locations, and the mapping that was applied."""
    visits, place_mapping = run_concurrently(
        aliases.sparkSession,
        lambda: get_cotraveller_visits(graph, get_cotravel_edges(graph)),
        lambda: build_place_mapping(graph, aliases),
    )
    return merge_places(visits, place_mapping), place_mapping


def delete_visited_edges(store: GraphStore) -> None:
    """Delete all VISITED edges from a stored graph without rewriting nodes or other edges."""
    store.drop_edges(VISITED)


def cotravel_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the co-travel network, excluding aircraft and airlines, and export its `edges` and `nodes`."""
    graph = load_graph(spark, data_dir)
    cotravel_edges = materialize(get_cotravel_edges(graph))
    export_graph(
        graph.spanned_by(cotravel_edges),
        out_dir or generate_folder_path(spark, "cotravel"),
    )
    return cotravel_edges


def visited_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each co-traveller to the locations supported by at least two claims."""
    graph = load_graph(spark, data_dir)
    return get_cotraveller_visits(graph, get_cotravel_edges(graph))


def visit_network(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert weighted visits, with canonicalized locations, into the graph stored in `out_dir`.

    Each version is a copy of the current input graph without the merged variants. Existing visits keep
    their edge ids from the previous version. Each version includes an `export` of the visits and their nodes.
    Rerunning on the same input stores the same graph. See also `delete_visited_edges`.
    """
    graph = load_graph(spark, data_dir)
    visits, place_mapping = get_canonical_visits(
        graph, load_table(spark, data_dir, "name_aliases")
    )
    visits = materialize(visits)
    edges = visits.selectExpr("entity_id AS src", "location_id AS dst", "weight")
    # With chained aliases, a variant can itself receive visits, in which case its node must be kept.
    unused_variants = place_mapping.join(
        visits.select("location_id").distinct(), "location_id", "anti"
    ).select("location_id")
    store = GraphStore(spark, out_dir or generate_folder_path(spark, "visit-graph"))
    merged_graph = graph.without_nodes(unused_variants)
    previous_graph = store.load()
    if previous_graph:
        merged_graph = merged_graph.with_edges(
            previous_graph.typed(VISITED).join(edges, ["src", "dst"], "semi")
        )
    version_dir = store.save(merged_graph.upsert_edges(VISITED, edges))
    export_graph(graph.spanned_by(edges), f"{version_dir}/export")
    return visits


def visit_undo_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and then delete the visits, reporting counts per edge type to verify no other edge was lost or rewritten."""
    store = GraphStore(spark, out_dir or generate_folder_path(spark, "visit-graph"))
    visit_network(spark, data_dir, store.path)
    graph_with_visits = store.load()
    delete_visited_edges(store)
    return summarize_edge_changes(graph_with_visits, store.load())


def canonical_place_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the location merge with visitor counts and total weight per canonical location, including unvisited ones."""
    graph = load_graph(spark, data_dir)
    aliases = load_table(spark, data_dir, "name_aliases")
    visits, _ = get_canonical_visits(graph, aliases)
    totals = visits.groupBy("location_id").agg(
        F.count("*").alias("unique_visitors"), F.sum("weight").alias("total_weight")
    )
    canonical_names = aliases.filter("label = 'Location'").selectExpr(
        "canonical AS name"
    )
    locations = lookup_join(
        graph.labelled("Location", "location_id", "name"),
        canonical_names,
        "name",
        "semi",
    )
    return locations.join(totals, "location_id", "left").fillna(0)


def ego_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the locations of each watchlist person and the visitors of each watchlist location by descending weight."""
    graph = load_graph(spark, data_dir)
    aliases = load_table(spark, data_dir, "name_aliases")
    visits, _ = get_canonical_visits(graph, aliases)
    bidirectional_edges = visits.selectExpr(
        """stack(2, entity_id, 'Entity', entity_name, location_id, location_name,
                    location_id, 'Location', location_name, entity_id, entity_name)
           AS (ego_id, ego_label, ego_name, neighbor_id, neighbor_name)""",
        "weight",
    )
    watchlist = aliases.selectExpr("label AS ego_label", "canonical AS ego_name")
    ego_edges = lookup_join(bidirectional_edges, watchlist, watchlist.columns, "semi")
    ranked = with_row_number(ego_edges, ["ego_id"], [F.desc("weight"), "neighbor_id"])
    return ranked.selectExpr(*bidirectional_edges.columns, "int(position) AS rank")
