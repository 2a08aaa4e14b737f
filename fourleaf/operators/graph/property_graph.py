"""A property graph stored as a table of nodes and a table of directed edges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.operators.joins import lookup_join
from fourleaf.operators.ordering import with_row_number


@dataclass(frozen=True)
class PropertyGraph:
    """An immutable graph of `nodes` (node_id, label) and `edges` (edge_id, src, dst, edge_type).

    All other columns are properties. Modifications return a new graph.
    """

    nodes: DataFrame
    edges: DataFrame

    def labelled(
        self, label: str, id_as: str = "node_id", name_as: str | None = None
    ) -> DataFrame:
        """Select the ids of the nodes with `label`, and their names if `name_as` is given, aliased for a join."""
        name_exprs = [f"name AS {name_as}"] if name_as else []
        return self.nodes.filter(F.col("label") == label).selectExpr(
            f"node_id AS {id_as}", *name_exprs
        )

    def typed(self, *edge_types: str) -> DataFrame:
        """Return the edges of the given types."""
        return self.edges.filter(F.col("edge_type").isin(*edge_types))

    def spanned_by(self, edges: DataFrame) -> PropertyGraph:
        """Return the subgraph consisting of the given edges and their endpoints."""
        return PropertyGraph(
            self.nodes.join(edge_endpoints(edges).distinct(), "node_id", "semi"), edges
        )

    def with_edges(self, edges: DataFrame) -> PropertyGraph:
        """Append the given edges, skipping those whose `edge_id` already exists."""
        new_edges = edges.join(self.edges, "edge_id", "anti")
        return PropertyGraph(
            self.nodes, self.edges.unionByName(new_edges, allowMissingColumns=True)
        )

    def upsert_edges(self, edge_type: str, edges: DataFrame) -> PropertyGraph:
        """Upsert (src, dst, properties) edges, keyed by edge type and endpoints.

        Replaced edges keep their ids, and new edges get ids above the current maximum.
        """
        join_keys = ["src", "dst"]
        existing_ids = (
            self.typed(edge_type)
            .groupBy(*join_keys)
            .agg(F.min("edge_id").alias("known_id"))
        )
        next_id = F.coalesce(
            self.edges.agg(F.max("edge_id")).scalar(), F.lit(0)
        ) + F.col("position")
        id_and_type_cols = F.coalesce("known_id", next_id).alias("edge_id"), F.lit(
            edge_type
        ).alias("edge_type")
        upserted = (
            with_row_number(edges, [], join_keys)
            .join(existing_ids, join_keys, "left")
            .select(*id_and_type_cols, *edges.columns)
        )
        unchanged = self.without_edges(edge_type).edges.unionByName(
            self.typed(edge_type).join(edges, join_keys, "anti")
        )
        return PropertyGraph(
            self.nodes, unchanged.unionByName(upserted, allowMissingColumns=True)
        )

    def without_edges(self, edge_type: str) -> PropertyGraph:
        """Drop all edges of the given type."""
        return PropertyGraph(
            self.nodes, self.edges.filter(F.col("edge_type") != edge_type)
        )

    def without_nodes(self, node_ids: DataFrame) -> PropertyGraph:
        """Drop the nodes listed in the single-column `node_ids`, along with their incident edges."""
        edges = self.edges
        for endpoint in ("src", "dst"):
            edges = lookup_join(
                edges, node_ids.toDF(endpoint), endpoint, "anti", keys_like=self.edges
            )
        nodes = self.nodes.join(node_ids.toDF("node_id"), "node_id", "anti")
        return PropertyGraph(nodes, edges.select(*self.edges.columns))


def edge_endpoints(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each edge into one `node_id` row per endpoint. A self-loop yields a single row."""
    return edges.selectExpr(
        "explode(IF(src = dst, array(src), array(src, dst))) AS node_id", *extra_cols
    )
