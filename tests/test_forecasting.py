"""Tests for forecasting and model interpretation: holdout accuracy and output invariants."""

import shutil
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fourleaf.learning.explain import (
    _sum_leaf_contributions,
    compute_permutation_importance,
    shapley_values,
)
from fourleaf.learning.models import (
    ConstantModel,
    cross_validate,
    make_per_subset_learner,
)
from fourleaf.learning.trees import TreeSettings, fit_amount_trees
from fourleaf.plans.customers import LABEL_COLUMN
from fourleaf.plans.customers.feature_catalog import FEATURE_NAMES
from fourleaf.plans.customers.features import customer_feature_table
from fourleaf.plans.forecasting import interpretation
from tests.support import (
    error,
    make_training_rows,
    median_baseline_mae,
    rank_correlation,
    run_statement,
)

FORECASTS = ("mae", "hurdle", "tweedie", "stratified")
FAST_SETTINGS = TreeSettings(learning_rate=0.5, max_trees=3)


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("forecasts")


@pytest.fixture(scope="module")
def customers(data_dir):
    return pd.DataFrame(run_statement(data_dir, "customer_feature_table")).set_index(
        "cust_id"
    )


def roc_auc(pdf):
    is_positive = pdf.y > 0
    return (
        pdf.probability.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def test_shapley_values_match_brute_force(spark):
    points = np.random.default_rng(5).integers(0, 6, (200, 4)).astype(float) * [
        1,
        1,
        1,
        0,
    ]
    train_df = make_training_rows(
        spark, points, points[:, 0] * points[:, 1] + points[:, 2]
    )
    model = fit_amount_trees(
        train_df,
        TreeSettings(
            max_trees=3, min_leaf_rows=3, feature_share=1, early_stopping=False
        ),
    )
    contributions, base_value = shapley_values(model.trees, F.col("features"))
    explained_rows = (
        model.score(train_df, "p").withColumn("shares", contributions).collect()
    )

    def expected_value(tree, node, point, coalition):
        if node.left < 0:
            return node.value
        left, right = tree[node.left], tree[node.right]
        p_left = (
            point[node.feature] <= node.threshold
            if node.feature in coalition
            else left.rows / node.rows
        )
        return p_left * expected_value(tree, left, point, coalition) + (
            1 - p_left
        ) * expected_value(tree, right, point, coalition)

    def coalition_value(point, coalition):
        return sum(
            expected_value(tree, tree[0], point, coalition) for tree in model.trees
        )

    def exact_shapley(point, feature):
        subsets = (
            subset
            for size in range(4)
            for subset in combinations(set(range(4)) - {feature}, size)
        )
        return sum(
            (
                coalition_value(point, {*subset, feature})
                - coalition_value(point, subset)
            )
            / 4
            / comb(3, len(subset))
            for subset in subsets
        )

    assert model.start + base_value == pytest.approx(
        np.mean([row.p for row in explained_rows])
    )
    for row in explained_rows[:20]:
        assert row.shares == pytest.approx(
            [exact_shapley(row.features, feature) for feature in range(4)], abs=1e-9
        )


def test_permutation_importance_permutes_values_across_all_rows(cluster):
    class IdentityModel:
        def score(self, df, output_col):
            return df.withColumn(output_col, F.expr("features[0]"))

    # With all-zero labels, the total error is the sum of the values, which only a true permutation preserves.
    values = np.arange(60.0)[:, None] ** 2
    unchanged = compute_permutation_importance(
        make_training_rows(cluster, values, [0.0] * 60), IdentityModel(), "id", [0], 3
    ).collect()
    degraded = compute_permutation_importance(
        make_training_rows(cluster, values, values[:, 0]), IdentityModel(), "id", [0], 3
    ).collect()
    assert [row.increase for row in unchanged] == [0, 0, 0] and len(
        {row.increase for row in degraded} - {0}
    ) == 3


def test_cross_validation_excludes_held_out_fold_from_training(spark):
    df = make_training_rows(spark, [[0]] * 4, [1.0, 10.0, 100.0, 1000.0]).withColumn(
        "fold", F.expr("nullif(id, 3)")
    )
    scored_df = cross_validate(
        df,
        3,
        make_per_subset_learner(
            lambda train_df: ConstantModel(train_df.agg(F.sum("y")).first()[0])
        ),
        "p",
    )
    assert sorted(scored_df.select("id", "p").collect()) == [
        (0, 110),
        (1, 101),
        (2, 11),
        (3, 11),
        (3, 101),
        (3, 110),
    ]


@pytest.mark.parametrize("fit", [fit_amount_trees])
@pytest.mark.parametrize("giant_label", [0.0, 1e7])
def test_model_is_robust_to_outlier_customer(spark, customers, fit, giant_label):
    train_pdf = customers.dropna(subset=LABEL_COLUMN)
    values = train_pdf[list(FEATURE_NAMES)].astype(float)
    outlier = customers.loc[customers.total_spent.idxmax(), list(FEATURE_NAMES)] * 1000
    train_df = make_training_rows(
        spark, [outlier, *values.to_numpy()], [giant_label, *train_pdf[LABEL_COLUMN]]
    )
    inliers = (
        fit(train_df).score(train_df.where("id > 0"), "p").select("y", "p").toPandas()
    )
    assert (
        error(inliers, "p") < median_baseline_mae(inliers)
        and rank_correlation(inliers.y, inliers.p) > 0.5
    )


def test_training_stops_early_on_noise(spark):
    rng = np.random.default_rng(2)
    train_df = make_training_rows(spark, rng.random((400, 3)), rng.random(400))
    assert (
        len(
            fit_amount_trees(
                train_df, TreeSettings(max_trees=200, min_leaf_rows=2)
            ).trees
        )
        < 10
    )


def test_rare_large_labels_are_not_clipped(spark):
    train_df = make_training_rows(
        spark, [[row_id < 5] for row_id in range(1000)], [9000.0] * 5 + [0.0] * 995
    )
    model = fit_amount_trees(
        train_df,
        TreeSettings(
            learning_rate=1, max_trees=1, min_leaf_rows=5, early_stopping=False
        ),
    )
    assert model.score(train_df, "p").where("p <> y").isEmpty()


def test_leaf_contributions_depend_on_satisfied_split_conditions():
    leaf = (
        [2, 0],
        np.array([1, -np.inf]),
        np.array([3, 5]),
        np.array([[1.0, 2, 3, 4], [10, 20, 30, 40]]),
    )
    points = np.array([[6.0, 0, 1], [6, 0, 3], [5, 0, 4], [5, 0, 2]])
    assert _sum_leaf_contributions([leaf, leaf], points).tolist() == [
        [20, 0, 2],
        [40, 0, 4],
        [60, 0, 6],
        [80, 0, 8],
    ]
