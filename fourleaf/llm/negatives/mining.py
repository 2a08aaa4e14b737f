"""Hard negative mining: find each anchor's nearest same-label rows, then similarly scored rows with other labels.

Vectors are quantized to integers, so scores are exact and ranks do not depend on rounding or hardware.
Anchors are partitioned into blocks and rows into shards, both of bounded size, and each task scores one block against
one shard. A task emits only its top k per anchor, so the cross join is never materialized, and nothing is broadcast
or collected.

The search takes two passes. Blocks are sorted by label, so the first pass (positives) sends a row only to the blocks
that contain its label. The positive scores define the score windows in which the second pass searches all rows for
negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fourleaf.llm.negatives.windows import (
    CANDIDATE_SCHEMA,
    HIGHEST_SCORE,
    LOWEST_SCORE,
    top_k_per_window,
)
from fourleaf.operators.joins import lookup_join
from fourleaf.operators.ordering import top_k, with_row_number
from fourleaf.workspace import materialize, materialize_with_metrics, scratch

BLOCK_VALUES = 1 << 22

# Add a fixed per-row overhead to the vector length so that the number of rows per task is bounded too.
_WEIGHT_EXPR = "size(vector) + 8"


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: at most `positives` positives per anchor and `negatives` negatives per positive.

    A negative must score between `easiest` and `hardest` times its positive's score, inclusive; rows that score higher
    are likely to be mislabelled. Each vector component x is quantized to floor(`scale` * x).
    """

    positives: int = 5
    negatives: int = 3
    easiest: float = 0.5
    hardest: float = 0.95
    scale: float = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.easiest <= self.hardest <= 1
        ):
            raise ValueError(
                "Ask for a positive and a negative at least, and for shares that rise within 0 to 1."
            )


@dataclass(frozen=True)
class _BlockGrid:
    """A grid of `blocks` anchor blocks by `shards` row shards, with one partition per (block, shard) pair."""

    blocks: int
    shards: int
    scale: float

    def search(
        self, anchors_df: DataFrame, candidates_df: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        """Return the top `k` rows per anchor and window, with their `rank`.

        `candidates_df` must contain one copy of each row for every `block` it is to be scored against.
        """

        def score_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
            return top_k_per_window(block, shard, self.scale, k, same_label)

        sharded_dfs = (
            anchors_df.withColumn(
                "shard", F.expr(f"explode(sequence(0, {self.shards - 1}))")
            ),
            candidates_df.withColumn(
                "shard", F.pmod(F.xxhash64("row"), self.shards)
            ).drop("row", "is_anchor"),
        )
        cell_id = F.expr(f"int(block * {self.shards} + shard)")
        grouped_anchors, grouped_candidates = (
            df.withColumn("cell", cell_id)
            .repartitionById(self.blocks * self.shards, "cell")
            .groupBy("cell")
            for df in sharded_dfs
        )
        scored_df = grouped_anchors.cogroup(grouped_candidates).applyInArrow(
            score_cell, from_arrow_schema(CANDIDATE_SCHEMA)
        )
        return top_k(scored_df, ["anchor", "window"], [F.desc("score"), "id"], k)


def _floor_product_sql(ratio: float, score_expr: str) -> str:
    """Build a SQL expression for floor(ratio * score_expr) that avoids integer overflow."""
    numerator, denominator = (
        Fraction(ratio).limit_denominator(10_000).as_integer_ratio()
    )
    remainder = f"pmod({score_expr}, {denominator})"
    return f"(({score_expr} - {remainder}) div {denominator} * {numerator} + {remainder} * {numerator} div {denominator})"


def _with_positives(
    anchors_df: DataFrame, rows: DataFrame, grid: _BlockGrid, k: int
) -> DataFrame:
    """Add a `positives` array sorted by rank, dropping anchors that have no positives."""
    unbounded_df = anchors_df.selectExpr(
        "*", f"array({LOWEST_SCORE}L) AS lows", f"array({HIGHEST_SCORE}L) AS highs"
    )
    candidates_df = lookup_join(
        rows, materialize(anchors_df.select("label", "block").distinct()), "label"
    )
    ranked_df = grid.search(unbounded_df, candidates_df, k, same_label=True)
    positives_df = ranked_df.groupBy("anchor").agg(
        F.expr("sort_array(collect_list(struct(rank, id, score))) AS positives")
    )
    return materialize(anchors_df.join(positives_df, "anchor"))


def _build_triplets(
    anchors_df: DataFrame, rows: DataFrame, grid: _BlockGrid, config: MiningConfig
) -> DataFrame:
    window_bounds = {
        "lows": F.expr(
            f"transform(positives.score, score -> -{_floor_product_sql(config.easiest, '-score')})"
        ),
        "highs": F.expr(
            f"transform(positives.score, score -> {_floor_product_sql(config.hardest, 'score')})"
        ),
    }
    candidates_df = rows.withColumn(
        "block", F.expr(f"explode(sequence(0, {grid.blocks - 1}))")
    )
    negatives_df = grid.search(
        anchors_df.withColumns(window_bounds).drop("positives"),
        candidates_df,
        config.negatives,
        same_label=False,
    )
    return negatives_df.join(
        anchors_df.selectExpr("anchor", "id AS anchor_id", "positives"), "anchor"
    ).selectExpr(
        "anchor_id",
        "positives[window].id AS positive_id",
        "rank",
        "id AS negative_id",
        "positives[window].score AS positive_score",
        "score AS negative_score",
    )


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    vector: str = "embedding",
    label: str = "label",
    id_col: str = "vec_id",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Mine training triplets for the rows that satisfy `is_anchor`, searching all rows for each anchor.

    Returns only `anchor_id`, `positive_id`, `rank` (1-based, among that positive's negatives), `negative_id`,
    `positive_score` and `negative_score`. A score is the inner product with the anchor. Rows are ranked by descending
    score, with ties broken by ascending integer `id_col`. Each task holds about `block_values` vector components from
    each side.

    Rows with a null id, label or vector, or with a null or non-finite component, are skipped. Vectors may be empty or
    of any length; missing components are treated as 0. Duplicate rows are counted separately, but a row is never a
    positive for an anchor with the same id. Positives without negatives produce no output, nor does an empty input.
    Other columns are ignored regardless of their names. Fails if the vectors are large enough that a score might
    overflow 64 bits.
    """
    input_df = rows.select(F.col(id_col).cast("bigint"), label, vector, is_anchor)
    input_df = input_df.toDF("id", "label", "vector", "is_anchor")
    valid_df = input_df.where(
        "id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )
    with scratch(rows.sparkSession) as keep:
        vectors_df, metrics = materialize_with_metrics(
            valid_df.withColumn("row", F.monotonically_increasing_id()),
            rows=F.expr(f"ifnull(sum({_WEIGHT_EXPR}), 1)"),
            anchors=F.expr(f"ifnull(sum(IF(is_anchor, {_WEIGHT_EXPR}, NULL)), 1)"),
        )
        num_blocks = math.ceil(metrics["anchors"] / block_values)
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        grid = _BlockGrid(
            num_blocks,
            math.ceil(max(metrics["rows"] / block_values, num_cores / num_blocks)),
            config.scale,
        )
        anchors_df = with_row_number(
            vectors_df.where("is_anchor"), [], ["label", "row"]
        ).selectExpr(
            "row AS anchor",
            "id",
            "label",
            "vector",
            f"(position - 1) * {num_blocks} div group_size AS block",
        )
        return keep(
            _build_triplets(
                _with_positives(anchors_df, vectors_df, grid, config.positives),
                vectors_df,
                grid,
                config,
            )
        )
