"""Common interface for fitted models, and model-agnostic cross-validation."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourleaf.workspace import checkpoint, map_concurrently

_MIN_ROWS_PER_PARTITION = 15_000
_MAX_ROWS_PER_PARTITION = 500_000


class Model(Protocol):
    """A fitted model."""

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the model's prediction for each row's `features` as `output_column`."""


# Fits one model per subset of the rows. Each subset is given as a filter condition.
Learner = Callable[[DataFrame, Sequence[Column]], Sequence[Model]]


@dataclass(frozen=True)
class ConstantModel:
    """Fallback model that predicts a constant when there is no usable training data."""

    value: float = 0.0

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the same prediction to every row."""
        return df.withColumn(output_column, F.lit(float(self.value)))


@dataclass(frozen=True)
class AveragingEnsemble:
    """Ensemble that averages several models, such as one per seed."""

    models: Sequence[Model]

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the mean of the models' predictions."""
        score_columns = [f"_part{index}" for index in range(len(self.models))]
        for model, score_column in zip(self.models, score_columns):
            df = model.score(df, score_column)
        return df.withColumn(
            output_column,
            F.expr(f"({' + '.join(score_columns)}) / {len(score_columns)}"),
        ).drop(*score_columns)


def with_ml_vector(df: DataFrame) -> DataFrame:
    """Add a `vector` column containing the `features` array as a Spark ML vector."""
    return df.withColumn("vector", array_to_vector("features"))


def num_training_partitions(df: DataFrame, n_rows: int) -> int:
    """Choose a partition count for `n_rows` rows. Training makes hundreds of passes, so small tables get few."""
    parallelism = min(
        math.ceil(n_rows / _MIN_ROWS_PER_PARTITION),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return max(parallelism, math.ceil(n_rows / _MAX_ROWS_PER_PARTITION), 1)


def checkpoint_for_training(df: DataFrame, id_column: str, n_rows: int) -> DataFrame:
    """Repartition and sort by id, then checkpoint, so that seeded training is reproducible."""
    n_partitions = max(num_training_partitions(df, n_rows), 2)
    return checkpoint(
        df.repartition(n_partitions, id_column).sortWithinPartitions(id_column)
    )


def make_per_subset_learner(fit: Callable[[DataFrame], Model]) -> Learner:
    """Create a learner that fits the subsets independently and concurrently."""
    return lambda df, conditions: map_concurrently(
        df.sparkSession, lambda condition: fit(df.filter(condition)), conditions
    )


def score_by_fold(
    df: DataFrame, models: Sequence[Model], output_column: str
) -> DataFrame:
    """Score each row with the model for its `fold`. Rows with a null fold are scored once by every model.

    The `model_fold` column identifies the model used.
    """
    fold = F.col("fold")
    scored_dfs = (
        model.score(df.filter(fold.isNull() | (fold == k)), output_column).withColumn(
            "model_fold", F.lit(k)
        )
        for k, model in enumerate(models)
    )
    return reduce(DataFrame.unionByName, scored_dfs).drop("features")


def cross_validate(
    df: DataFrame, n_folds: int, learner: Learner, output_column: str
) -> DataFrame:
    """Fit one model per `fold` on the remaining folds, then score the rows with `score_by_fold`."""
    return score_by_fold(
        df, learner(df, [F.col("fold") != k for k in range(n_folds)]), output_column
    )
