"""Gradient-boosted trees for regression and classification, trained many models at a time.

Spark ML's GBT starts from a squared-error tree, uses a fixed step size and has no early-stopping patience, so it
fits skewed, zero-inflated labels poorly. Here Spark ML only grows the trees, on the gradient of the loss, and each
leaf is then set to the value that minimizes the loss: for regression, the exact median of the previous round's
residuals. (Friedman, "Greedy function approximation: a gradient boosting machine", 2001.)

Features are materialized and partitioned once. Only the scores carry over between rounds, with the same partitioning
and sort order. Folds, seeds and trials that are trained together share every pass except tree growing.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourleaf.learning.boosting import residuals
from fourleaf.learning.boosting.losses import ABSOLUTE, Loss
from fourleaf.learning.boosting.model import BoostedTrees
from fourleaf.learning.boosting.rounds import Progress, Round
from fourleaf.learning.boosting.settings import TreeSettings
from fourleaf.learning.boosting.shapes import (
    GrownTree,
    Shape,
    checked_vectors,
    grow,
    leaf_count,
    read_shapes,
    route,
)
from fourleaf.learning.models import AveragingEnsemble, Model, num_training_partitions
from fourleaf.operators.quantiles import median_bounds
from fourleaf.workspace import (
    checkpoint,
    map_concurrently,
    materialize_with_metrics,
    release,
    scratch,
    with_settings,
)

_VALIDATION_ONE_IN_N = 8

_ROUND_SPARK_CONF = {
    # Checkpointing an adaptive plan loses its output partitioning and sort order.
    "spark.sql.adaptive.enabled": "false",
    # Ids are never null, and an inferred not-null filter would copy the features in every pass.
    "spark.sql.constraintPropagation.enabled": "false",
    # Score rows are narrow. Any lower limit makes Spark recompute the batch size after every row.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # Share Python workers and generated code across all training runs.
    "spark.sql.artifact.isolation.enabled": "false",
}
_PARTITION_CONF_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.limit.initialNumPartitions",
)


class TrainingTarget(NamedTuple):
    """One model to train. Rows with a null `label` are excluded, and `validates` overrides the validation split."""

    label: Column
    settings: TreeSettings = TreeSettings()
    loss: Loss = ABSOLUTE
    validates: Column | None = None


@dataclass
class _TrainingState:
    """Training state of one model. `added` holds the leaf values of the current candidate trees, last in `grown`."""

    progress: Progress
    size: int = 0
    start: float = 0.0
    grown: list[GrownTree] = field(default_factory=list)
    rounds: list[Round] = field(default_factory=list)
    added: np.ndarray = field(default_factory=lambda: np.empty((0, 0)))

    def offer(self, candidates: Sequence[GrownTree]) -> None:
        self.grown += candidates
        self.added = np.zeros((len(candidates), max(map(leaf_count, candidates))))

    def record(self, round_: Round) -> None:
        self.added[round_.shape] += round_.values
        self.rounds.append(
            round_._replace(shape=len(self.grown) - len(self.added) + round_.shape)
        )
        self.progress = self.progress.after(
            round_.validation_error, round_.values.any()
        )

    @property
    def goes_on(self) -> bool:
        return self.size > 0 and not self.progress.finished

    def kept_shapes(self) -> list[int]:
        return sorted({round_.shape for round_ in self.rounds[: self.progress.best]})

    def fitted(self, shapes: Iterator[Shape]) -> BoostedTrees:
        learning_curve = np.reshape(
            [(round_.train_error, round_.validation_error) for round_ in self.rounds],
            (-1, 2),
        )
        rounds_and_shapes = self.rounds[: self.progress.best], dict(
            zip(self.kept_shapes(), shapes)
        )
        return BoostedTrees(
            self.start,
            *rounds_and_shapes,
            learning_curve,
            self.progress.loss.on_log_odds,
        )


def _validation_masks(
    rows: DataFrame, targets: Sequence[TrainingTarget]
) -> Iterator[Column]:
    """Yield each target's validation mask. The hash split is skipped if it would leave no training rows."""
    buckets = [
        F.pmod(
            F.xxhash64(F.lit(target.settings.seed), "features"), _VALIDATION_ONE_IN_N
        )
        for target in targets
    ]
    flags_df = rows.agg(
        *(
            F.bool_or(target.label.isNotNull() & (bucket != 0))
            for target, bucket in zip(targets, buckets)
        )
    )
    for target, bucket, has_train_rows in zip(targets, buckets, flags_df.first()):
        hash_mask = (bucket == 0) & F.lit(
            bool(has_train_rows) and target.settings.early_stopping
        )
        yield (
            hash_mask if target.validates is None else target.validates.eqNullSafe(True)
        )


def _init_training_states(
    labels: DataFrame, targets: Sequence[TrainingTarget]
) -> list[_TrainingState]:
    """Initialize each model with its optimal constant score, represented as a single-leaf tree."""
    model_ids = range(len(targets))
    exploded_df = residuals.explode_by_model(labels, dict.fromkeys(model_ids, ()))
    states = [
        _TrainingState(Progress(target.loss, target.settings)) for target in targets
    ]
    split_stats = median_bounds(
        exploded_df, ["model", "validates"], "y", total=F.sum("y")
    ).take(2 * len(targets))
    for stats in split_stats:
        if not stats.validates:
            state = states[stats.model]
            state.size = sum(
                other.n for other in split_stats if other.model == stats.model
            )
            state.start = state.progress.loss.start(
                stats.n, stats.total, (stats.low + stats.high) / 2
            )
            state.added = np.array([[state.start]])
    return states


def _cache_sorted_by_id(df: DataFrame, num_partitions: int) -> DataFrame:
    """Cache a materialized table partitioned and sorted by `id`, so two such tables join without a shuffle or sort."""
    return df.repartition(num_partitions, "id").sortWithinPartitions("id").persist()


def _regrow(
    features: DataFrame,
    n_features: int,
    scores: DataFrame,
    active: Mapping[int, _TrainingState],
) -> DataFrame:
    """Grow new candidate trees on each model's current gradient, then checkpoint the scores and leaf assignments."""

    def grow_candidates(model_id: int) -> list[GrownTree]:
        loss, settings, completed_rounds, *_ = active[model_id].progress
        gradients_df = residuals.compute_gradients(
            scores, model_id, active[model_id].added, loss
        )
        return grow(
            features.join(gradients_df, "id"), n_features, settings, completed_rounds
        )

    leaf_values = {model_id: state.added for model_id, state in active.items()}
    candidates = map_concurrently(features.sparkSession, grow_candidates, active)
    for state, trees in zip(active.values(), candidates):
        state.offer(trees)
    routed_df = scores.join(
        route(features, list(chain.from_iterable(candidates))), "id"
    )
    return checkpoint(
        residuals.update_scores_and_leaves(
            routed_df, leaf_values, list(map(len, candidates))
        )
    )


def _train(
    df: DataFrame, size: int, n_features: int, states: Sequence[_TrainingState]
) -> None:
    """Alternate between growing trees and running boosting rounds until every model has finished."""
    num_partitions = num_training_partitions(df, size)
    row_counts = [state.size for state in states]
    df = with_settings(
        df, _ROUND_SPARK_CONF | dict.fromkeys(_PARTITION_CONF_KEYS, str(num_partitions))
    )
    df = df.filter(residuals.in_any_model_sql(len(states)))
    features = _cache_sorted_by_id(checked_vectors(df), num_partitions)
    # Derive a new `id` column. Sharing that of the features would make every join a self-join and miss the score cache.
    scores = _cache_sorted_by_id(
        df.drop("features").withColumn("id", F.col("id") + 0), num_partitions
    )
    try:
        # Warm both caches up front, or models growing their first trees concurrently would each populate them.
        features.hint("merge").join(scores, "id").count()
        while active := {
            model_id: state for model_id, state in enumerate(states) if state.goes_on
        }:
            previous_scores, scores = (
                scores,
                _regrow(features.hint("merge"), n_features, scores, active).persist(),
            )
            release(previous_scores.unpersist())
            progress = {model_id: state.progress for model_id, state in active.items()}
            leaf_values = {model_id: state.added for model_id, state in active.items()}
            for round_ in residuals.run_boosting_rounds(
                scores, progress, leaf_values, row_counts
            ):
                active[round_.model].record(round_)
    finally:
        features.unpersist()
        scores.unpersist()


def fit_boosted_trees(
    rows: DataFrame, targets: Sequence[TrainingTarget]
) -> list[BoostedTrees]:
    """Train one model per target on the `features` column. A target with no training rows gives a score of 0."""
    spark = rows.sparkSession
    labels = [target.label for target in targets]
    state_columns = map(
        residuals.first_state, count(), labels, _validation_masks(rows, targets)
    )
    with scratch(spark):
        training_df, metrics = materialize_with_metrics(
            rows.select(
                F.monotonically_increasing_id().alias("id"), "features", *state_columns
            ),
            size=F.count("*"),
            n_features=F.max(F.size("features")),
        )
        states = _init_training_states(training_df, targets)
        if any(state.goes_on for state in states):
            _train(training_df, metrics["size"], metrics["n_features"], states)
    shapes = iter(
        read_shapes(
            spark,
            [state.grown[index] for state in states for index in state.kept_shapes()],
        )
    )
    return [state.fitted(shapes) for state in states]


def fit_amount_trees(
    rows: DataFrame,
    settings: TreeSettings = TreeSettings(),
    validates: Column | None = None,
) -> BoostedTrees:
    """Fit `y` with absolute-error loss, starting from its median. `validates` overrides the validation split."""
    return fit_boosted_trees(
        rows, [TrainingTarget(F.col("y"), settings, validates=validates)]
    )[0]


def fit_amount_models(
    rows: DataFrame,
    subsets: Sequence[Column],
    settings: TreeSettings = TreeSettings(),
    seeds: Sequence[int] = (),
) -> list[Model]:
    """Fit one model per row subset, like `fit_amount_trees` but in one run. Each model averages over any `seeds`."""
    variants = [replace(settings, seed=seed) for seed in seeds] or [settings]
    models = iter(
        fit_boosted_trees(
            rows,
            [
                TrainingTarget(F.when(subset, F.col("y")), variant)
                for subset in subsets
                for variant in variants
            ],
        )
    )
    return [AveragingEnsemble(list(islice(models, len(variants)))) for _ in subsets]
