"""Claim graph pattern queries shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fourleaf.operators.cooccurrence import count_shared_keys
from fourleaf.operators.graph.property_graph import PropertyGraph
from fourleaf.operators.joins import lookup_join

RELATED_TO = "RELATED_TO"
ENDPOINT_COLUMNS = ("src", "src_name", "dst", "dst_name")


def filter_entity_edges(graph: PropertyGraph, edges: DataFrame) -> DataFrame:
    """Filter to edges whose endpoints are both entities, adding `src_name` and `dst_name`."""
    entity_edges = edges
    for endpoint in ("src", "dst"):
        entity_edges = lookup_join(
            entity_edges,
            graph.labelled("Entity", endpoint, f"{endpoint}_name"),
            endpoint,
            keys_like=edges,
        )
    return entity_edges


def get_claim_edges(graph: PropertyGraph, edge_type: str, dst_col: str) -> DataFrame:
    """Return the `edge_type` edges that start at a claim as (claim, `dst_col`), including parallel edges."""
    edges = graph.typed(edge_type).selectExpr("src AS claim", f"dst AS {dst_col}")
    return lookup_join(edges, graph.labelled("Claim", "claim"), "claim", "semi")


def count_claims_by_entity_and_place(
    graph: PropertyGraph, entities: DataFrame, places: DataFrame, min_count: int = 1
) -> DataFrame:
    """Return the `count` of distinct claims per entity and place, where the entity is the actor or target.

    `entities` has columns (entity_id, entity_name) and `places` has (location_id, location_name).
    """
    claim_locations = lookup_join(
        get_claim_edges(graph, "AT_LOCATION", "location_id"), places, "location_id"
    ).distinct()
    role_edges = graph.typed("ACTOR", "TARGET").selectExpr(
        "src AS claim", "dst AS entity_id"
    )
    claim_entities = lookup_join(role_edges, entities, "entity_id").distinct()
    return count_shared_keys(
        claim_entities, claim_locations, "claim", min_count, keys_like=role_edges
    )
