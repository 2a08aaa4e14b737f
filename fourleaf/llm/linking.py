"""Compute link counts and connected components from per-task links, without emitting all pairs in a group.

Each task reduces its links to one row per node: its local degree and a leader, the representative of its local
component. Summing the counts and connecting nodes to their leaders gives the same result as the full edge list.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.operators.graph.components import connected_components, label_components
from fourleaf.operators.graph.links import to_undirected_links
from fourleaf.operators.joins import lookup_join
from fourleaf.workspace import materialize


class LinkStats:
    """Accumulates per-node link statistics within a task.

    `partners` counts distinct neighbours, `links` weights each neighbour by its number of `copies`, and `leader` is
    the representative of the node's local component.
    """

    def __init__(self, copies: np.ndarray):
        self._copies = copies
        self.leader = np.arange(len(copies))
        self.partners, self.links = np.zeros((2, len(copies)), np.int64)

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Add links between the nodes at these indices. Each link must be added only once, in either direction."""
        for nodes, neighbors in ((src, dst), (dst, src)):
            np.add.at(self.partners, nodes, 1)
            np.add.at(self.links, nodes, self._copies[neighbors])
        self.leader = label_components(
            self.leader[src], self.leader[dst], len(self.leader)
        )[self.leader]


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Given edges as two bigint id columns, return the `component` of each `node` that is linked to another."""
    directed_edges = edges.toDF("src", "dst").selectExpr(
        "'' AS network", "src", "dst", "1 AS weight"
    )
    return connected_components(
        materialize(to_undirected_links(directed_edges))
    ).select("node", "component")


def with_components(
    df: DataFrame,
    classes: DataFrame,
    link_stats: DataFrame,
    content_cols: Sequence[str],
) -> DataFrame:
    """Add `component_id` and `n_links` to a DataFrame that has an `id` column and the `content_cols`.

    Rows with equal content are linked. `classes` has one row per distinct content, with the minimum `id`, the number
    of `copies` and a unique `node`. `link_stats` has the per-task rows of `node`, `id`, `links` and the `leader` id.
    """
    components = smallest_reachable(link_stats.select("id", "leader")).toDF(
        "id", "component"
    )
    linked_classes = (
        classes.join(
            link_stats.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .filter("copies > 1 OR links > 0")
        .join(components, "id", "left")
        .selectExpr(
            *content_cols,
            "coalesce(component, id) AS lowest",
            "coalesce(links, 0) + copies - 1 AS links",
        )
    )
    return lookup_join(
        df, materialize(linked_classes), content_cols, "left"
    ).selectExpr(
        *df.columns,
        "coalesce(lowest, id) AS component_id",
        "coalesce(links, 0) AS n_links",
    )


def build_equivalence_classes(df: DataFrame, content_cols: Sequence[str]) -> DataFrame:
    """Materialize the `classes` input of `with_components`. Duplicate counts are pre-aggregated before the shuffle."""
    classes = df.groupBy(*content_cols).agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    return materialize(classes.withColumn("node", F.monotonically_increasing_id()))
