"""Tests for gradient boosting, checking per-round computations against NumPy."""

import tracemalloc
from dataclasses import replace
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from fourleaf.learning import trees
from fourleaf.learning.boosting import residuals as residual_table
from fourleaf.learning.trees import TrainingTarget, TreeSettings, fit_boosted_trees
from fourleaf.operators.quantiles import median_bounds
from fourleaf.workspace import checkpoint, materialize, release, scratch
from tests.support import make_training_rows, list_stored_files

RNG = np.random.default_rng(3)
POINTS = RNG.integers(0, 12, (600, 4)).astype(float)
LABELS = (POINTS[:, 0] * POINTS[:, 1] + 9 * POINTS[:, 2] + RNG.exponential(20, 600)) * (
    RNG.random(600) < POINTS[:, 0] / 12
)
HOLDOUT_MASK = np.arange(600) % 5 == 0

NO_REUSE_SETTINGS = TreeSettings(
    max_trees=4, max_depth=3, min_leaf_rows=8, feature_share=1
)
REUSE_SETTINGS = replace(
    NO_REUSE_SETTINGS,
    learning_rate=0.02,
    max_trees=60,
    feature_share=0.5,
    candidates=3,
    reuse_share=0.5,
)


def find_leaf(tree, point):
    index = 0
    while tree[index].left >= 0:
        index = (
            tree[index].left
            if point[tree[index].feature] <= tree[index].threshold
            else tree[index].right
        )
    return index


def replay_boosting_rounds(model):
    """Yield (tree, leaf index per row, previous scores, updated scores) for each boosting round."""
    scores = np.full(len(POINTS), model.start)
    for tree in model.trees:
        leaves = np.array([find_leaf(tree, point) for point in POINTS])
        previous_scores = scores
        scores = scores + [tree[leaf].value for leaf in leaves]
        yield tree, leaves, previous_scores, scores


@pytest.mark.parametrize("rate", [0.001, 0.05, 1])
def test_round_budget_and_patience_scale_inversely_with_learning_rate(rate):
    settings = TreeSettings(learning_rate=rate)
    assert settings.round_budget >= 5 / rate and settings.patient_rounds >= 0.3 / rate


@pytest.mark.parametrize(
    "option",
    [{"learning_rate": 0}, {"l1_penalty": -1}, {"candidates": 0}, {"reuse_share": 2}],
)
def test_rejects_invalid_settings(option):
    with pytest.raises(ValueError):
        TreeSettings(**option)


def test_median_bounds_are_exact_for_any_group_size(spark):
    group_expr = "CASE WHEN id < 3 THEN 0 WHEN id < 43 THEN 1 WHEN id < 50000 THEN 2 ELSE 3 END AS group"
    values_df = spark.range(90_001).selectExpr(
        group_expr, "double(IF(id > 70000, 0, hash(id))) AS value"
    )
    actual = (
        median_bounds(values_df, ["group"], "value", 15, mean=F.avg("value"))
        .orderBy("group")
        .collect()
    )
    for row, (_, group_values) in zip(
        actual, values_df.toPandas().groupby("group").value, strict=True
    ):
        sorted_values = sorted(group_values)
        k = -(-(len(group_values) - 15) // 2)
        assert (row.low, row.high) == (
            (sorted_values[k - 1], sorted_values[-k]) if k > 0 else (None, None)
        )
        assert (row.n, row.mean) == (
            len(group_values),
            pytest.approx(group_values.mean()),
        )


def test_checkpoints_are_deleted_on_scratch_exit_or_release(spark):
    files_before = list_stored_files(spark)
    with scratch(spark) as retain:
        retained_df = retain(materialize(checkpoint(spark.range(9))).where("id > 3"))
    assert retained_df.count() == 5
    release(retained_df, checkpoint(spark.range(3)))
    assert list_stored_files(spark) <= files_before


def test_scores_are_recomputed_only_for_changed_tree():
    leaves = np.arange(1800).reshape(3, 600) % 256
    leaf_values = np.linspace(-9, 9, 768).reshape(3, 256)
    split = residual_table._DataSplit(LABELS, POINTS[:, 0], leaves, 256)
    for tree_index in (0, 2, 2, 1):
        leaf_values[tree_index] += 0.1
        scores = split.scores(leaf_values)
        assert np.array_equal(
            scores,
            POINTS[:, 0] + np.take_along_axis(leaf_values, leaves, axis=1).sum(axis=0),
        )
        assert split.scores(leaf_values.copy()) is scores
    assert split.leaves.itemsize == 1


def test_rows_unused_by_any_model_are_excluded_from_boosting(spark, monkeypatch):
    row_counts, original_regrow = [], trees._regrow

    def record_row_counts(features, n_features, scores, active):
        row_counts.append((features.count(), scores.count()))
        return original_regrow(features, n_features, scores, active)

    monkeypatch.setattr(trees, "_regrow", record_row_counts)
    train_df = make_training_rows(spark, POINTS, LABELS)
    settings = replace(NO_REUSE_SETTINGS, max_trees=2)
    targets = [
        TrainingTarget(F.when(F.col("id") % 3 == remainder, F.col("y")), settings)
        for remainder in range(3)
    ]
    subset_models = fit_boosted_trees(train_df, targets[:2])
    all_models = fit_boosted_trees(train_df, targets)
    assert row_counts == [(400, 400)] * 2 + [(600, 600)] * 2
    for model, expected in zip(subset_models, all_models):
        assert model.trees == expected.trees and np.array_equal(
            model.curve, expected.curve
        )
