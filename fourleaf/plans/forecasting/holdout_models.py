"""Models trained once on 80% of the labelled customers and evaluated on holdout data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.functions.vectors import constant
from fourleaf.learning.hurdle import fit_hurdle
from fourleaf.learning.linear import fit_monotone
from fourleaf.learning.trees import TreeSettings
from fourleaf.operators.splits import with_80_10_10_split
from fourleaf.plans.customers.feature_catalog import FEATURE_NAMES
from fourleaf.plans.forecasting.dataset import load_model_rows
from fourleaf.plans.predictions.evaluation import error_metrics
from fourleaf.sources.csv_files import write_report
from fourleaf.workspace import materialize, generate_folder_path

# Predictions must be non-decreasing in purchase activity (1) and non-increasing in inactivity (-1).
MONOTONE_CONSTRAINTS = {
    "total_spent": 1,
    "log_total_spent": 1,
    "n_orders": 1,
    "revenue_last_90d": 1,
    "n_products": 1,
    "recency_days": -1,
    "avg_days_between_orders": -1,
}


def _load_split_rows(
    spark: SparkSession, data_dir: str, features_dir: str | None
) -> DataFrame:
    assign_split = partial(with_80_10_10_split, id_column="cust_id")
    return load_model_rows(
        spark, data_dir, features_dir, assign_split, labelled_only=True
    )


def _write_metrics(predictions: DataFrame, subset: str, out_dir: str) -> None:
    eval_df = predictions.filter(F.col("subset") == subset).selectExpr(
        "subset", "y", "prediction AS p"
    )
    write_report(error_metrics(eval_df, ["subset"]), f"{out_dir}/metrics")


def clv_log_hurdle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TreeSettings = TreeSettings(),
    features_dir: str | None = None,
) -> DataFrame:
    """Predict CLV with a hurdle model whose second stage fits log amounts. Writes `metrics` for the test set."""
    dataset = _load_split_rows(spark, data_dir, features_dir)
    scored = fit_hurdle(
        dataset.filter("subset = 'train'"), settings, on_log_scale=True
    ).score(dataset, "prediction")
    predictions = materialize(
        scored.select(
            "cust_id", "y", "subset", "probability", "log_amount", "prediction"
        )
    )
    _write_metrics(
        predictions, "test", out_dir or generate_folder_path(spark, "log-hurdle")
    )
    return predictions


def clv_monotone_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Fit a model under `MONOTONE_CONSTRAINTS` and return predictions before and after increasing each constrained feature.

    Writes `metrics` for the validation set.
    """
    dataset = _load_split_rows(spark, data_dir, features_dir)
    model = fit_monotone(
        dataset.filter("subset = 'train'"),
        [MONOTONE_CONSTRAINTS.get(name, 0) for name in FEATURE_NAMES],
    )

    def score_non_negative(df: DataFrame, output_col: str) -> DataFrame:
        return model.score(df, output_col).withColumn(
            output_col, F.expr(f"greatest({output_col}, 0)")
        )

    predictions = materialize(score_non_negative(dataset, "prediction"))
    _write_metrics(
        predictions, "validation", out_dir or generate_folder_path(spark, "monotone")
    )
    feature_indices = constant(
        {name: FEATURE_NAMES.index(name) for name in MONOTONE_CONSTRAINTS},
        "map<string,int>",
    )
    perturbed = predictions.select(
        "*", F.explode(feature_indices).alias("feature", "raised")
    ).withColumn(
        "features",
        F.expr(
            "transform(features, (x, position) -> IF(position = raised, x + abs(x) + 1, x))"
        ),
    )
    rescored = score_non_negative(perturbed, "raised_prediction")
    return rescored.select(
        "cust_id", "feature", "y", "subset", "prediction", "raised_prediction"
    )
