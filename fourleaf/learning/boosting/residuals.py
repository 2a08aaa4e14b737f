"""Labels and scores for multiple models in one narrow table, and the aggregations each boosting round needs.

The table has an `id` and one column per model. That column is null if the model does not use the row; otherwise it
is a struct of the label `y`, the validation flag `validates`, the `score`, and the row's `leaves` in the model's
current candidate trees. A round only updates a few leaf values, so nothing is written until new trees are grown.

Each round runs three aggregations, shared by all models. A model whose row count is within `ROWS_PER_TASK_CONF`
needs no cross-task aggregation; such models are each trained in a single task instead, with the same results.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fourleaf.learning.boosting.losses import LeafTotals, Loss
from fourleaf.learning.boosting.rounds import Added, Progress, Round, take_rounds
from fourleaf.operators.batches import to_matrix, rebatch

ROWS_PER_TASK_CONF = "spark.fourleaf.boostingRowsPerTask"

_DEFAULT_ROWS_PER_TASK = 500_000
_SCORES_PER_BLOCK = 1_000_000
_ROUND_TYPES = [pa.int32()] * 3 + [pa.list_(pa.float64())] * 3 + [pa.float64()] * 2
_ROUND_SCHEMA = pa.schema(zip(Round._fields, _ROUND_TYPES, strict=True))


def _model_column_name(model: int) -> str:
    return f"model_{model}"


def first_state(model: int, label: Column, validates: Column) -> Column:
    """Build a model's initial state column: a score of 0 and one single-leaf tree."""
    fields = {
        "y": label.cast("double"),
        "validates": validates,
        "score": F.lit(0.0),
        "leaves": F.array(F.lit(0)),
    }
    state = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.when(label.isNotNull(), state).alias(_model_column_name(model))


def in_any_model_sql(n_models: int) -> str:
    """Return a SQL predicate matching rows that any model uses for training or validation."""
    return " OR ".join(
        f"{_model_column_name(model)} IS NOT NULL" for model in range(n_models)
    )


def _current(model: int, leaf_values: np.ndarray) -> list[str]:
    """Return SQL expressions for a model's `y`, `validates` and `score`, with `leaf_values` added to the score."""
    model_col = _model_column_name(model)
    tree_exprs = (
        f"from_json('{json.dumps(values.tolist())}', 'array<double>')[{model_col}.leaves[{tree}]]"
        for tree, values in enumerate(leaf_values)
    )
    return [
        f"{model_col}.y",
        f"{model_col}.validates",
        f"{model_col}.score + ({' + '.join(tree_exprs) or 0}) AS score",
    ]


def explode_by_model(scores_df: DataFrame, leaf_values: Added) -> DataFrame:
    """Explode each row into (id, model, y, validates, score, leaves) for every model in `leaf_values` that uses it."""
    structs = (
        f"struct({model} AS model, {', '.join(_current(model, values))}, {_model_column_name(model)}.leaves)"
        for model, values in leaf_values.items()
    )
    return scores_df.selectExpr("id", f"inline(array({', '.join(structs)}))").where(
        "y IS NOT NULL"
    )


def compute_gradients(
    scores_df: DataFrame, model: int, leaf_values: np.ndarray, loss: Loss
) -> DataFrame:
    """Return the `id` and current `gradient` of a model's training rows."""
    train_df = scores_df.selectExpr("id", *_current(model, leaf_values)).where(
        "NOT validates"
    )
    return train_df.selectExpr("id", f"{loss.gradient_sql} AS gradient")


def update_scores_and_leaves(
    routed_df: DataFrame, leaf_values: Added, tree_counts: Sequence[int]
) -> DataFrame:
    """Add `leaf_values` to the scores and replace each model's leaf assignments.

    The `leaves` column of `routed_df` concatenates the new assignments in model order, with `tree_counts` giving
    the number of trees per model.
    """
    columns = []
    for (model, values), start, count in zip(
        leaf_values.items(), accumulate(tree_counts, initial=1), tree_counts
    ):
        state = f"struct({', '.join(_current(model, values))}, slice(leaves, {start}, {count}) AS leaves)"
        columns.append(
            f"IF({_model_column_name(model)} IS NULL, NULL, {state}) AS {_model_column_name(model)}"
        )
    return routed_df.selectExpr("id", *columns)


def _training_column_exprs(model: int, n_trees: int) -> dict[str, str]:
    """Return SQL by alias that flattens a model's label (null for non-training rows), score and leaves."""
    model_col = _model_column_name(model)
    leaves = {
        f"leaf_{model}_{tree}": f"{model_col}.leaves[{tree}]" for tree in range(n_trees)
    }
    return {
        f"y_{model}": f"IF({model_col}.validates, NULL, {model_col}.y)",
        f"score_{model}": f"{model_col}.score",
    } | leaves


def _median_rank(rows: np.ndarray, progress: Progress) -> np.ndarray:
    """Return the L1-adjusted median rank (k in `LeafTotals`) for leaves with the given row counts."""
    return np.ceil((rows - progress.settings.l1_penalty) / 2).astype(int)


@dataclass(frozen=True)
class _DistributedResiduals:
    """Residuals of models whose rows are distributed across the cluster. Only one row per leaf is collected.

    A leaf's median residuals are bounded by the minimum and maximum of its per-block medians. The first pass
    computes these bounds. The second shuffles the few residuals within the bounds and only counts the rest.
    """

    scores: DataFrame
    progress: Mapping[int, Progress]

    def _per_model(self, leaf_values: Added, get_sql: Callable[[Progress], str]) -> str:
        return f"CASE model {' '.join(f'WHEN {model} THEN {get_sql(self.progress[model])}' for model in leaf_values)} END"

    def _per_leaf(
        self,
        leaf_values: Added,
        compute_stats: Callable[[int, _DataSplit], dict],
        schema: str,
        *agg_exprs: str,
    ) -> dict[int, np.ndarray]:
        """Run `compute_stats` on each block of training rows and aggregate the results by leaf.

        Return one array per model, indexed by (aggregate, tree, leaf).
        """
        model_exprs = {
            model: _training_column_exprs(model, len(values))
            for model, values in leaf_values.items()
        }

        def compute_block_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in rebatch(
                batches, math.ceil(_SCORES_PER_BLOCK / len(leaf_values))
            ):
                for model, values in leaf_values.items():
                    y, score, *leaves = map(
                        np.asarray,
                        block.select(list(model_exprs[model])).drop_null().columns,
                    )
                    if len(y):
                        keys = {
                            "model": np.full(values.size, model),
                            "cell": np.arange(values.size),
                        }
                        yield pa.record_batch(
                            keys
                            | compute_stats(
                                model, _DataSplit(y, score, leaves, values.shape[1])
                            )
                        )

        flat_df = self.scores.selectExpr(
            *(
                f"{sql} AS {name}"
                for exprs in model_exprs.values()
                for name, sql in exprs.items()
            )
        )
        block_stats_df = flat_df.mapInArrow(
            compute_block_stats, f"model bigint, cell bigint, {schema}"
        )
        leaf_stats = (
            block_stats_df.groupBy("model", "cell")
            .agg(*map(F.expr, agg_exprs))
            .toArrow()
            .sort_by("cell")
        )
        model_ids, _, *columns = map(np.asarray, leaf_stats.columns)
        stats = np.array(columns, float)
        return {
            model: stats[:, model_ids == model].reshape(-1, *values.shape)
            for model, values in leaf_values.items()
        }

    def _sums_and_bounds(self, leaf_values: Added) -> dict[int, LeafTotals]:
        """Compute leaf totals in which `low` and `high` are only bounds on the exact values."""
        progress = self.progress

        def compute_stats(model: int, split: _DataSplit) -> dict:
            ranks = _median_rank(split.rows, progress[model]).clip(1, split.rows)
            totals = split.totals(leaf_values[model], progress[model].loss, ranks)
            return {name: values.ravel() for name, values in totals._asdict().items()}

        schema = (
            "rows bigint, gradient double, curvature double, low double, high double"
        )
        bounds = "min(IF(rows > 0, low, NULL))", "max(IF(rows > 0, high, NULL))"
        stats = self._per_leaf(
            leaf_values,
            compute_stats,
            schema,
            "sum(rows)",
            "sum(gradient)",
            "sum(curvature)",
            *bounds,
        )
        return {model: LeafTotals(*arrays) for model, arrays in stats.items()}

    def leaf_totals(self, leaf_values: Added) -> dict[int, LeafTotals]:
        bounded_totals = self._sums_and_bounds(leaf_values)
        ranks = {
            model: _median_rank(totals.rows, self.progress[model])
            for model, totals in bounded_totals.items()
        }

        def compute_stats(model: int, split: _DataSplit) -> dict:
            totals, k = bounded_totals[model], ranks[model]
            bounds = {
                "low": totals.low,
                "high": totals.high,
                "low_rank": k,
                "high_rank": np.int64(totals.rows) + 1 - k,
            }
            n_below, in_range = split.between(
                leaf_values[model], totals.low, totals.high
            )
            return {name: values.ravel() for name, values in bounds.items()} | {
                "below": n_below,
                "inside": in_range,
            }

        schema = "low double, high double, low_rank bigint, high_rank bigint, below bigint, inside array<double>"
        index_exprs = (
            f"max({rank}) - sum(below) - 1" for rank in ("low_rank", "high_rank")
        )
        sorted_expr = "sort_array(flatten(collect_list(inside)))"
        median_exprs = (
            f"IF({i} < 0, max(low), coalesce(get({sorted_expr}, try_cast({i} AS int)), max(high)))"
            for i in index_exprs
        )
        median_models = {
            model: values
            for model, values in leaf_values.items()
            if self.progress[model].loss.steps_to_medians
        }
        model_medians = (
            self._per_leaf(median_models, compute_stats, schema, *median_exprs)
            if median_models
            else {}
        )
        return bounded_totals | {
            model: LeafTotals(
                *bounded_totals[model][:3], *np.where(ranks[model] > 0, medians, 0)
            )
            for model, medians in model_medians.items()
        }

    def errors(self, leaf_values: Added) -> dict[int, tuple[float, float]]:
        error_sql = self._per_model(leaf_values, lambda state: state.loss.error_sql)
        errors_df = (
            explode_by_model(self.scores, leaf_values)
            .groupBy("model", "validates")
            .agg(F.expr(f"avg({error_sql})"))
        )
        means = {
            (model, validates): mean
            for model, validates, mean in errors_df.take(2 * len(leaf_values))
        }
        return {
            model: (means[model, False], means.get((model, True), math.nan))
            for model in leaf_values
        }


class _DataSplit:
    """Training or validation rows of one model, held in memory within a task."""

    def __init__(
        self, y: np.ndarray, score: np.ndarray, leaves: Sequence[np.ndarray], width: int
    ):
        self.y = y
        self._score = score
        self.leaves = np.ascontiguousarray(leaves, np.min_scalar_type(width - 1))
        self._cells = self.leaves + width * np.arange(len(leaves))[:, None]
        self._width = width
        self._added, self._parts, self._current = (
            np.zeros((len(leaves), width)),
            np.zeros(self.leaves.shape),
            score,
        )

    @classmethod
    def of(cls, rows: pa.Table, n_trees: int, width: int) -> _DataSplit:
        leaves = to_matrix(rows["leaves"]).T if len(rows) else np.empty((n_trees, 0))
        return cls(rows["y"].to_numpy(), rows["score"].to_numpy(), leaves, width)

    def scores(self, leaf_values: np.ndarray) -> np.ndarray:
        """Return the current scores. A round updates only one tree, so per-tree contributions are cached."""
        if len(
            changed_trees := np.flatnonzero((leaf_values != self._added).any(axis=1))
        ):
            for tree in changed_trees:
                leaf_values.take(self._cells[tree], out=self._parts[tree], mode="clip")
            self._added, self._current = (
                leaf_values.copy(),
                self._score + self._parts.sum(axis=0),
            )
        return self._current

    def sums(
        self, values: np.ndarray | None = None, leaves: np.ndarray | None = None
    ) -> np.ndarray:
        return np.array(
            [
                np.bincount(ids, values, self._width)
                for ids in (self.leaves if leaves is None else leaves)
            ]
        )

    @cached_property
    def rows(self) -> np.ndarray:
        return self.sums()

    def totals(self, leaf_values: np.ndarray, loss: Loss, k: np.ndarray) -> LeafTotals:
        score = self.scores(leaf_values)
        end_offsets = self.rows.cumsum(axis=1)
        has_valid_rank = k > 0
        if not loss.steps_to_medians:
            return LeafTotals(
                self.rows,
                *map(self.sums, loss.slopes(self.y, score)),
                *np.zeros((2, *k.shape)),
            )
        residuals = self.y - score
        order = residuals.argsort()
        leaves = self.leaves.take(order, axis=1)
        sign_offsets = [(residuals < 0).sum(), (residuals <= 0).sum()]
        # The absolute error gradient has only three values, each covering a contiguous range of the sorted rows.
        n_negative, n_zero = (
            self.sums(leaves=segment).astype(float)
            for segment in np.split(leaves, sign_offsets, axis=1)[:2]
        )
        sums = (self.rows, self.rows - 2 * n_negative - n_zero, n_zero)
        leaf_order = leaves.argsort(axis=1, kind="stable")
        indices = (
            index * has_valid_rank
            for index in (end_offsets - self.rows + k - 1, end_offsets - k)
        )
        medians = (
            residuals[order[np.take_along_axis(leaf_order, index, axis=1)]]
            * has_valid_rank
            for index in indices
        )
        return LeafTotals(*sums, *medians)

    def between(
        self, leaf_values: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """For each (tree, leaf), return the count of residuals <= `low` and the residuals in (`low`, `high`)."""
        residuals = self.y - self.scores(leaf_values)
        is_below = residuals <= low.take(self._cells)
        tree_ids, row_ids = np.nonzero(~is_below & (residuals < high.take(self._cells)))
        flat_leaf_ids = self._cells[tree_ids, row_ids]
        offsets = np.append(
            0, np.bincount(flat_leaf_ids, minlength=leaf_values.size).cumsum()
        )
        in_range = pa.ListArray.from_arrays(
            offsets, residuals[row_ids[flat_leaf_ids.argsort()]]
        )
        return np.bincount(self._cells[is_below], minlength=leaf_values.size), in_range


class _LocalResiduals:
    """Residuals of a single model whose rows are all in the current task."""

    def __init__(self, rows: pa.Table, progress: Progress, n_trees: int, width: int):
        is_validation = rows["validates"].to_numpy()
        splits = rows.filter(~is_validation), rows.filter(is_validation)
        self._training, self._validation = (
            _DataSplit.of(split, n_trees, width) for split in splits
        )
        self._loss, self._ranks = progress.loss, _median_rank(
            self._training.rows, progress
        )

    def leaf_totals(self, leaf_values: Added) -> dict[int, LeafTotals]:
        ((model, values),) = leaf_values.items()
        return {model: self._training.totals(values, self._loss, self._ranks)}

    def errors(self, leaf_values: Added) -> dict[int, tuple[float, float]]:
        ((model, values),) = leaf_values.items()
        split_errors = (
            self._loss.errors(split.y, split.scores(values))
            for split in (self._training, self._validation)
        )
        return {
            model: tuple(
                errors.mean() if len(errors) else math.nan for errors in split_errors
            )
        }


def _run_rounds_in_tasks(
    scores_df: DataFrame, progress: Mapping[int, Progress], leaf_values: Added
) -> Iterator[Round]:
    def train(rows: pa.Table) -> pa.Table:
        model = rows["model"][0].as_py()
        residuals = _LocalResiduals(
            rows.sort_by("id"), progress[model], *leaf_values[model].shape
        )
        rounds = take_rounds(residuals, {model: progress[model]}, leaf_values)
        return pa.table(list(map(list, zip(*rounds))), _ROUND_SCHEMA)

    exploded_df = explode_by_model(
        scores_df, dict.fromkeys(progress, ())
    ).repartitionById(max(progress) + 1, "model")
    results = (
        exploded_df.groupBy("model")
        .applyInArrow(train, from_arrow_schema(_ROUND_SCHEMA))
        .toArrow()
        .sort_by("number")
    )
    return map(Round, *(column.to_numpy().tolist() for column in results.columns))


def run_boosting_rounds(
    scores_df: DataFrame,
    progress: Mapping[int, Progress],
    leaf_values: Added,
    row_counts: Sequence[int],
) -> Iterator[Round]:
    """Run `take_rounds` on the stored scores, training each model in one task or distributed based on its row count."""
    max_rows = int(
        scores_df.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK))
    )
    if small_models := {
        model: state
        for model, state in progress.items()
        if row_counts[model] <= max_rows
    }:
        yield from _run_rounds_in_tasks(scores_df, small_models, leaf_values)
    if large_models := {
        model: state for model, state in progress.items() if model not in small_models
    }:
        yield from take_rounds(
            _DistributedResiduals(scores_df, large_models), large_models, leaf_values
        )
