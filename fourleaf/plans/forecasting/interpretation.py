"""Feature importance and attribution for predicted revenue, using a 20% holdout of the labelled customers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.functions.text import contains_any
from fourleaf.learning.explain import (
    compute_permutation_importance,
    shapley_values,
    split_statistics,
)
from fourleaf.learning.trees import BoostedTrees, TreeSettings, fit_amount_trees
from fourleaf.operators.ordering import top_k
from fourleaf.operators.splits import with_holdout
from fourleaf.plans.customers.feature_catalog import FEATURE_NAMES
from fourleaf.plans.forecasting.dataset import load_model_rows
from fourleaf.sources.csv_files import write_report
from fourleaf.sources.tables import create_small_table
from fourleaf.workspace import materialize, generate_folder_path

# Maps each business theme to substrings of feature names. The first matching theme is used.
THEME_KEYWORDS = {
    "recency": ("recency",),
    "spending": ("revenue", "spent"),
    "frequency": ("order", "frequency", "lifetime"),
    "returns": ("return",),
    "discounts": ("discount",),
    "brands": ("brand",),
    "products": ("product", "category", "color", "size"),
}
NUM_TOP_FEATURES = 20


@dataclass(frozen=True)
class _HoldoutEvaluation:
    """A fitted model with its holdout set, holdout row count and holdout mean absolute error (MAE)."""

    model: BoostedTrees
    holdout: DataFrame
    size: int
    mae: float | None


def _fit_and_evaluate(
    spark: SparkSession, data_dir: str, settings: TreeSettings, features_dir: str | None
) -> _HoldoutEvaluation:
    assign_split = partial(with_holdout, id_column="cust_id", one_in=5)
    dataset = load_model_rows(
        spark, data_dir, features_dir, assign_split, labelled_only=True
    )
    model = fit_amount_trees(dataset.filter("NOT held_out"), settings)
    holdout = dataset.filter("held_out")
    return _HoldoutEvaluation(
        model,
        holdout,
        *model.score(holdout, "p").selectExpr("count(*)", "avg(abs(y - p))").first(),
    )


def feature_theme(feature_name: Column) -> Column:
    """Map a feature name to its business theme."""
    return F.coalesce(
        *(
            F.when(contains_any(feature_name, keywords), theme)
            for theme, keywords in THEME_KEYWORDS.items()
        ),
        F.lit("other"),
    )


def model_interpretation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
    features_dir: str | None = None,
) -> DataFrame:
    """Rank features by split gain. Writes the `importance` and `top_features` reports."""
    out_dir = out_dir or generate_folder_path(spark, "interpretation")
    evaluation = _fit_and_evaluate(spark, data_dir, settings, features_dir)
    split_stats = zip(
        FEATURE_NAMES, *split_statistics(evaluation.model.trees, len(FEATURE_NAMES))
    )
    importance = create_small_table(
        spark, split_stats, "feature string, gain_share double, split_count bigint"
    )
    report = top_k(
        importance, [], [F.desc("gain_share"), "feature"], len(FEATURE_NAMES)
    ).withColumns(
        {
            "theme": feature_theme(F.col("feature")),
            "holdout_mae": F.lit(evaluation.mae).cast("double"),
        }
    )
    write_report(report, f"{out_dir}/importance", "rank")
    top_features = report.filter(F.col("rank") <= NUM_TOP_FEATURES).select(
        "rank", "feature", "gain_share", "theme"
    )
    write_report(top_features, f"{out_dir}/top_features", "rank")
    return report


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    repeats: int = 5,
    settings: TreeSettings = TreeSettings(),
    features_dir: str | None = None,
) -> DataFrame:
    """Measure the increase in holdout MAE when each feature is permuted. Writes the `importance` report."""
    evaluation = _fit_and_evaluate(spark, data_dir, settings, features_dir)
    _, split_counts = split_statistics(evaluation.model.trees, len(FEATURE_NAMES))
    mae_increases = np.zeros((len(FEATURE_NAMES), repeats))
    if split_counts.any():
        error_increases = compute_permutation_importance(
            evaluation.holdout,
            evaluation.model,
            "cust_id",
            np.flatnonzero(split_counts),
            repeats,
        )
        for feature_index, repeat, total_increase in error_increases.take(
            mae_increases.size
        ):
            mae_increases[feature_index, repeat - 1] = total_increase / evaluation.size
    report = create_small_table(
        spark,
        (
            (name, evaluation.mae, row.tolist(), row.mean(), row.std())
            for name, row in zip(FEATURE_NAMES, mae_increases)
        ),
        "feature string, baseline_mae double, increases array<double>, importance_mean double, importance_std double",
    )
    write_report(
        report,
        f"{out_dir or generate_folder_path(spark, 'permutation')}/importance",
        F.desc("importance_mean"),
    )
    return report


def feature_attributions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
    features_dir: str | None = None,
) -> DataFrame:
    """Decompose each holdout prediction into per-feature Shapley values. Writes the `mean_contributions` report."""
    evaluation = _fit_and_evaluate(spark, data_dir, settings, features_dir)
    contributions, expected_sum = shapley_values(
        evaluation.model.trees, F.col("features")
    )
    explained = materialize(
        evaluation.model.score(evaluation.holdout, "prediction").select(
            "cust_id",
            "prediction",
            F.col("features").alias("feature_value"),
            contributions.alias("contribution"),
        )
    )
    attributions = explained.withColumn("feature", F.lit(list(FEATURE_NAMES))).select(
        "cust_id",
        F.inline(F.arrays_zip("feature", "feature_value", "contribution")),
        F.lit(evaluation.model.start + expected_sum).alias("base_value"),
        "prediction",
    )
    mean_contributions = attributions.groupBy("feature").agg(
        F.expr("avg(abs(contribution)) AS mean_abs_contribution")
    )
    out_dir = out_dir or generate_folder_path(spark, "attributions")
    write_report(
        mean_contributions,
        f"{out_dir}/mean_contributions",
        F.desc("mean_abs_contribution"),
    )
    return attributions
