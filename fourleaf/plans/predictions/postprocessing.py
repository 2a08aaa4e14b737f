"""Jobs that post-process each model's predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fourleaf.plans.customers.features import load_churn_signals
from fourleaf.plans.predictions import corrections
from fourleaf.plans.predictions.alignment import IS_OOF, load_scores
from fourleaf.plans.predictions.methods import CONTENDERS, PostProcessor
from fourleaf.plans.predictions.rules import recency_trials
from fourleaf.plans.predictions.sweep import score_candidates
from fourleaf.sources.csv_files import write_report
from fourleaf.sources.prediction_files import write_prediction_files
from fourleaf.sources.tables import load_table
from fourleaf.workspace import materialize, generate_folder_path, run_concurrently

_KEY_COLUMNS = ("model", "split", "cust_id")


def _filter_fittable_models(scores: DataFrame, min_oof_scores: int) -> DataFrame:
    """Keep the scores of models that have enough out-of-fold scores to fit a correction."""
    return corrections.join_fitted_params(
        scores,
        corrections.count_labels(scores).filter(f"n_oof >= {min_oof_scores}"),
        "semi",
    )


def _build_postprocessor(spark: SparkSession, data_dir: str) -> PostProcessor:
    return PostProcessor(load_table(spark, data_dir, "customer_targets"))


def _load_scores_with_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, signals = run_concurrently(
        spark,
        lambda: load_scores(spark, data_dir),
        lambda: load_churn_signals(spark, data_dir),
    )
    return scores.join(signals, "cust_id", "left")


def _prepare_chain_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PostProcessor]:
    scores, processor = run_concurrently(
        spark,
        lambda: _filter_fittable_models(
            materialize(_load_scores_with_signals(spark, data_dir)), 2
        ),
        _build_postprocessor(spark, data_dir).prepared,
    )
    return scores, processor


def force_zero_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each model's lowest predictions to zero to match the zero rate of the labels."""
    zeroed = corrections.zero_at_label_rate(
        load_scores(spark, data_dir), "p", "prediction"
    )
    return zeroed.select(*_KEY_COLUMNS, "rate", "prediction")


def snap_and_clip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each prediction to the nearest observed revenue and, separately, clip it at the labels' 99th percentile."""
    methods = {"snapped": "snap_only", "clipped": "clip_only"}
    return (
        _build_postprocessor(spark, data_dir)
        .with_methods(load_scores(spark, data_dir), **methods)
        .select(*_KEY_COLUMNS, *methods)
    )


def recency_rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each of three fixed rules for customers with long inactivity or high return rates."""
    rules = {
        name: name for name in ("recency_rule", "floor_first_rule", "behavioral_rule")
    }
    scores = _load_scores_with_signals(spark, data_dir)
    return (
        _build_postprocessor(spark, data_dir)
        .with_methods(scores, **rules)
        .select(*_KEY_COLUMNS, *rules)
    )


def tune_zero_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAE when its lowest predictions are zeroed at 11 candidate rates."""
    _, trials = corrections.evaluate_zero_rates(
        load_scores(spark, data_dir).filter(IS_OOF), "p"
    )
    return trials.selectExpr(
        "model", "step", "numerator / denominator AS rate", "n_zeroed", "mae", "best"
    )


def tune_scale_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale each model's predictions by the factor that minimises its absolute error."""
    scaled = corrections.scale_by_best_factor(
        _filter_fittable_models(load_scores(spark, data_dir), 1), "p", "prediction"
    )
    return scaled.select(*_KEY_COLUMNS, "factor", "prediction")


def tune_recency_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error for 36 parameter combinations of the recency rule and flag the selected one."""
    return recency_trials(_load_scores_with_signals(spark, data_dir), "p")


def quantile_map_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile-map each model's predictions to the label distribution, preserving their order."""
    mapped = corrections.map_to_label_quantiles(
        load_scores(spark, data_dir), "p", "prediction"
    )
    return mapped.select(*_KEY_COLUMNS, "level", "prediction")


def combined_postprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain quantile mapping, zeroing, scaling, snapping, the recency rule and clipping."""
    scores, processor = _prepare_chain_inputs(spark, data_dir)
    combined = processor.with_methods(
        scores, strong_combo="strong_combo", ultra_combo="ultra_combo"
    )
    return combined.select(
        *_KEY_COLUMNS, "rate", "factor", "strong_combo", "ultra_combo"
    )


def best_postprocess(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    methods: Sequence[str] = CONTENDERS,
) -> DataFrame:
    """Evaluate `methods` on the out-of-fold predictions and apply each model's best one to both splits.

    Pass a single method to apply only that one. Writes the `oof` and `score` predictions and the
    `method_errors` report for every model.
    """
    out_dir = out_dir or generate_folder_path(spark, "postprocessed")
    scores, processor = _prepare_chain_inputs(spark, data_dir)
    predictions, errors = processor.apply_best(scores, methods)
    write_report(errors, f"{out_dir}/method_errors", "model", "oof_mae")
    write_prediction_files(predictions.select(*_KEY_COLUMNS, "prediction"), out_dir)
    return predictions.select(*_KEY_COLUMNS, "method", "oof_mae", "prediction")


def postprocess_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 166 post-processing candidates on each model's out-of-fold predictions."""
    return score_candidates(*_prepare_chain_inputs(spark, data_dir))
