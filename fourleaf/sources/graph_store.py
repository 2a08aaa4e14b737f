"""Versioned property graph storage, and CSV exports for visualization tools."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fourleaf.operators.graph.property_graph import PropertyGraph
from fourleaf.sources.csv_files import write_csv
from fourleaf.sources.tables import load_table, glob_paths
from fourleaf.sources.versions import VersionStore
from fourleaf.workspace import run_concurrently


def load_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    """Load the property graph from the node and edge tables in `data_dir`."""
    return PropertyGraph(
        load_table(spark, data_dir, "graph_nodes"),
        load_table(spark, data_dir, "graph_edges"),
    )


def export_graph(graph: PropertyGraph, out_dir: str) -> None:
    """Export the graph as two CSV directories: `nodes` (id, label and name) and `edges`."""
    run_concurrently(
        graph.nodes.sparkSession,
        lambda: write_csv(
            graph.nodes.select("node_id", "label", "name"), f"{out_dir}/nodes"
        ),
        lambda: write_csv(graph.edges, f"{out_dir}/edges"),
    )


def summarize_edge_changes(before: PropertyGraph, after: PropertyGraph) -> DataFrame:
    """Count the edges of each type in two stored versions, and how many in `after` were written to new files."""
    edges_before, edges_after = (
        graph.edges.select(
            "edge_type",
            F.input_file_name().alias("file"),
            F.lit(is_later).alias("is_later"),
        )
        for graph, is_later in ((before, False), (after, True))
    )
    count_exprs = F.expr("count_if(NOT is_later) AS earlier"), F.expr(
        "count_if(is_later) AS later"
    )
    counts_per_file = (
        edges_before.union(edges_after).groupBy("edge_type", "file").agg(*count_exprs)
    )
    total_exprs = (
        "sum(earlier) AS n_before",
        "sum(later) AS n_after",
        "sum(IF(earlier = 0, later, 0)) AS n_rewritten",
    )
    return counts_per_file.groupBy("edge_type").agg(*map(F.expr, total_exprs))


@dataclass(frozen=True)
class GraphStore:
    """A versioned graph store. Readers see the latest committed version.

    Edges are partitioned by type, and each version shares unchanged files with earlier versions.
    """

    spark: SparkSession
    path: str

    def load(self) -> PropertyGraph | None:
        """Load the current graph, or return None if none has been saved."""
        if (manifest := VersionStore(self.spark, self.path).manifest()) is None:
            return None
        reader = self.spark.read.schema(StructType.fromJson(manifest["edge_schema"]))
        edges = reader.parquet(
            *(f"{self.path}/{folder}" for folder in manifest["edges"].values())
        )
        return PropertyGraph(
            self.spark.read.parquet(f"{self.path}/{manifest['nodes']}"), edges
        )

    def save(self, graph: PropertyGraph) -> str:
        """Commit `graph` as a new version and return the version's directory."""
        version_store = VersionStore(self.spark, self.path)
        version = version_store.begin()
        version_dir = f"{self.path}/{version}"
        edges = graph.edges.withColumn("of_type", F.col("edge_type"))
        run_concurrently(
            self.spark,
            lambda: graph.nodes.write.parquet(f"{version_dir}/nodes"),
            lambda: edges.write.partitionBy("of_type").parquet(f"{version_dir}/edges"),
        )
        partition_names = (
            path.rpartition("/")[2]
            for path in glob_paths(self.spark, f"{version_dir}/edges/of_type=*")
        )
        edge_paths = {
            unquote(name.partition("=")[2]): f"{version}/edges/{name}"
            for name in partition_names
        }
        schema = graph.edges.schema.jsonValue()
        version_store.commit(
            version,
            {"nodes": f"{version}/nodes", "edges": edge_paths, "edge_schema": schema},
        )
        return version_dir

    def drop_edges(self, edge_type: str) -> None:
        """Drop all edges of `edge_type` from the current graph. Only a new manifest is written."""
        version_store = VersionStore(self.spark, self.path)
        if (manifest := version_store.manifest()) is None:
            raise FileNotFoundError(f"No graph is stored at {self.path}")
        if manifest["edges"].pop(edge_type, None):
            version_store.commit(version_store.begin(), manifest)
