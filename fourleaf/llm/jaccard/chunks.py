"""Split neighborhoods into task-sized chunks and identify the classes that still need to be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.llm.jaccard.shingles import FINGERPRINT_COLUMNS
from fourleaf.llm.linking import smallest_reachable
from fourleaf.operators.joins import lookup_join
from fourleaf.operators.ordering import with_running_sum
from fourleaf.workspace import materialize

# Fixed weight added to each set's shingle count, so that the number of sets per chunk is also bounded.
_SET_OVERHEAD = 512
_WEIGHT_EXPR = f"n_shingles + {_SET_OVERHEAD}"


def assign_chunks(classes_df: DataFrame, chunk_shingles: int) -> DataFrame:
    """Assign each equivalence class a `chunk` by cumulative weight, ordered by neighborhood and set size."""
    sort_cols = ["neighborhood", "n_shingles", *FINGERPRINT_COLUMNS]
    cumulative_df = with_running_sum(
        classes_df.withColumn("weight", F.expr(_WEIGHT_EXPR)), [], sort_cols, "weight"
    )
    return materialize(
        cumulative_df.selectExpr(
            *classes_df.columns, f"(running - weight) div {chunk_shingles} AS chunk"
        )
    )


def chunk_spans(chunked_df: DataFrame) -> DataFrame:
    """Return the `first` and `last` chunk of each multi-chunk neighborhood, flagged `wide` if it spans more than two."""
    spans_df = chunked_df.groupBy("neighborhood").agg(
        F.min("chunk").alias("first"), F.max("chunk").alias("last")
    )
    return spans_df.filter("last > first").withColumn(
        "wide", F.expr("last > first + 1")
    )


def with_adjacent_partners(chunked_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add a `partners` column listing each class's own chunk and the adjacent chunks in its neighborhood."""
    partners_expr = "sequence(IF(first < chunk, chunk - 1, chunk), IF(chunk < last, chunk + 1, chunk)) AS partners"
    return lookup_join(chunked_df, spans_df, "neighborhood", "left").selectExpr(
        *chunked_df.columns, partners_expr
    )


def get_unconnected_classes(
    classes_df: DataFrame, link_stats_df: DataFrame, chunk_shingles: int
) -> DataFrame:
    """Return the classes of neighborhoods that `link_stats_df` does not yet connect into a single component.

    The `bloc` column holds the component id if the component is large enough to fill a chunk, and is null otherwise.
    """
    link_stats_df = materialize(link_stats_df.join(classes_df, "node", "semi"))
    components_df = smallest_reachable(link_stats_df.select("id", "leader")).toDF(
        "id", "bloc"
    )
    linked_df = materialize(
        classes_df.join(link_stats_df, "node", "semi").join(components_df, "id")
    )
    large_components_df = (
        linked_df.groupBy("bloc")
        .agg(F.expr(f"sum({_WEIGHT_EXPR}) AS weight"))
        .filter(f"weight >= {chunk_shingles}")
    )
    members_df = lookup_join(
        linked_df, materialize(large_components_df), "bloc", "semi"
    ).select("node", "bloc")
    classes_df = materialize(classes_df.join(members_df, "node", "left"))
    is_disconnected = F.expr(
        "count(bloc) < count(*) OR min(bloc) < max(bloc) AS divided"
    )
    disconnected_df = materialize(
        classes_df.groupBy("neighborhood").agg(is_disconnected).filter("divided")
    )
    return lookup_join(classes_df, disconnected_df, "neighborhood", "semi")
