"""Assign each piece a sequence and an offset using a single packing plan for the whole corpus.

Pieces of equal length are interchangeable, so the plan only specifies where the n-th piece of each length goes.
Pieces are numbered in evenly sized range partitions, which avoids skew when most of them share one length, and are
then joined to the plan. The size of the plan depends on the capacity, not on the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.llm.packing.patterns import SequenceLayout, plan_layouts
from fourleaf.operators.ordering import with_row_number
from fourleaf.sources.tables import create_small_table
from fourleaf.workspace import materialize

_RUN_SCHEMA = "length bigint, first bigint, last bigint, copies bigint, first_sequence bigint, first_offset bigint"


def _length_histogram(pieces_df: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        pieces_df.filter("length <> 0").groupBy("length").count().take(capacity + 1)
    ):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit sequences of {capacity}."
            )
        histogram[length] = count
    return histogram


def _iter_placement_runs(
    layouts: Sequence[SequenceLayout],
) -> Iterator[tuple[int, ...]]:
    """Yield one `_RUN_SCHEMA` row per layout and length, giving the range of that length's pieces assigned to it."""
    placed_counts, sequence_id = Counter(), 0
    for contents, repeats in layouts:
        offset = 0
        for length, copies in contents:
            yield length, placed_counts[length] + 1, placed_counts[
                length
            ] + copies * repeats, copies, sequence_id, offset
            placed_counts[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    order_by: Sequence[str] = ("doc_id", "piece"),
    depth: int = 4,
) -> DataFrame:
    """Add `sequence_id` and `offset` so that each sequence is filled contiguously with at most `capacity` tokens.

    A fitted pattern has up to `depth` pieces. Pieces of equal `length` are assigned slots in `order_by` order, and
    duplicate rows each get their own slot. Pieces with a null or zero length get nulls; a length that is negative
    or exceeds the capacity raises an error. An empty input produces no rows.
    """
    row_id = F.monotonically_increasing_id().alias("row")
    indexed_df = materialize(
        pieces_df.select(
            row_id, F.col("length").cast("bigint"), F.struct("*").alias("piece")
        )
    )
    layouts = plan_layouts(_length_histogram(indexed_df, capacity), depth)
    runs_df = create_small_table(
        pieces_df.sparkSession, _iter_placement_runs(layouts), _RUN_SCHEMA
    ).select(F.struct("*").alias("run"))

    # Number only the keys so that the token ids are shuffled just once, in the join with the placements.
    keys_df = indexed_df.select(
        "row",
        "length",
        F.struct(*(F.col("piece")[name] for name in order_by)).alias("key"),
    )
    join_condition = F.expr(
        "length = run.length AND position BETWEEN run.first AND run.last"
    )
    placements_df = (
        with_row_number(keys_df, ["length"], ["key", "row"])
        .join(F.broadcast(runs_df), join_condition)
        .selectExpr(
            "row",
            "run.first_sequence + (position - run.first) div run.copies AS sequence_id",
            "run.first_offset + (position - run.first) % run.copies * length AS offset",
        )
    )
    placed_piece = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed_df.join(placements_df, "row", "left")
        .select(placed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and the start `offsets` of its pieces."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences_df = (
        placed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
    )
    return sequences_df.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> joined || ids) AS ids",
        "parts.offset AS offsets",
    )
