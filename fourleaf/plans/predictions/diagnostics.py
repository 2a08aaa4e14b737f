"""Per-model error diagnostics: data for calibration, residual and confusion matrix plots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.functions.numeric import log_amount, right_closed_bin
from fourleaf.operators.classification import classification_report, confusion_counts
from fourleaf.operators.correlation import correlation_matrix
from fourleaf.operators.ordering import top_k, with_row_number
from fourleaf.operators.profiling import histogram
from fourleaf.operators.quantiles import box_plot_stats
from fourleaf.operators.splits import SEED, shuffle_key
from fourleaf.plans.customers.exploration import REVENUE_SEGMENTS, revenue_segment
from fourleaf.plans.customers.features import load_churn_signals
from fourleaf.plans.predictions.alignment import LabelAlignment, load_alignment
from fourleaf.workspace import run_concurrently

# Bins of days since the last purchase, as (inclusive upper bound, label).
RECENCY_BINS = (
    (30, "0-30"),
    (90, "31-90"),
    (180, "91-180"),
    (365, "181-365"),
    (500, "366-500"),
    (10000, "500+"),
)


def _explode_bins(
    df: DataFrame, column: str, bins: Sequence[tuple[float, str]]
) -> DataFrame:
    return df.withColumn(column, F.explode(F.lit([name for _, name in bins])))


def decile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual revenue per decile, on each model's own customers and on those common to all."""
    alignment = load_alignment(spark, data_dir)
    in_every_model = (
        f"count(*) OVER (PARTITION BY cust_id) = {alignment.models.count()}"
    )
    populations = alignment.pairs.withColumn(
        "common", F.expr(in_every_model)
    ).selectExpr(
        "model",
        "cust_id",
        "y",
        "p",
        "explode(IF(common, array('own', 'common'), array('own'))) AS population",
    )
    decile_expr = "int(IF(position = 1, 1, (10 * (position - 1) - 1) DIV (group_size - 1) + 1)) AS decile"
    return (
        with_row_number(populations, ["model", "population"], ["p", "cust_id"])
        .groupBy("model", "population", F.expr(decile_expr))
        .agg(
            F.count("*").alias("n_customers"),
            F.avg("y").alias("avg_actual"),
            F.avg("p").alias("avg_predicted"),
            F.avg(log_amount(F.col("y"))).alias("avg_log_actual"),
            F.avg(F.log1p("p")).alias("avg_log_predicted"),
        )
    )


def error_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAE by days since the customer's last purchase, including empty bins."""
    alignment, signals = run_concurrently(
        spark,
        lambda: load_alignment(spark, data_dir),
        lambda: load_churn_signals(spark, data_dir),
    )
    errors = (
        alignment.pairs.join(signals, "cust_id")
        .groupBy(
            "model",
            right_closed_bin(F.col("recency_days"), RECENCY_BINS).alias("recency_bin"),
        )
        .agg(F.count("*").alias("n_customers"), F.expr("avg(abs(y - p)) AS mae"))
    )
    all_bins = _explode_bins(alignment.models, "recency_bin", RECENCY_BINS)
    return all_bins.join(errors, ["model", "recency_bin"], "left").fillna(
        {"n_customers": 0}
    )


def model_prediction_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the models' predictions on their common customers. Less correlated models gain more from blending."""
    alignment = load_alignment(spark, data_dir)
    models = sorted(alignment.models.toArrow()["model"].to_pylist())
    common_scores = (
        alignment.pairs.groupBy("cust_id")
        .agg(F.expr("sort_array(collect_list(struct(model, p))).p AS scores"))
        .filter(F.size("scores") == len(models))
    )
    matrix = correlation_matrix(common_scores, F.col("scores"), models)
    correlations = matrix.toDF("model_a", "model_b", "n_customers", "correlation")
    model_pairs = alignment.models.toDF("model_a").withColumn(
        "model_b", F.explode(F.lit(models).cast("array<string>"))
    )
    return model_pairs.join(correlations, ["model_a", "model_b"], "left").fillna(
        {"n_customers": 0}
    )


def _load_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_alignment(spark, data_dir).pairs.selectExpr(
        "model", "y - p AS residual"
    )


def residual_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of each model's residuals to show bias and outliers."""
    return box_plot_stats(_load_residuals(spark, data_dir), ["model"], "residual")


def residual_histograms(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute a histogram of each model's residuals (actual minus predicted)."""
    return histogram(
        _load_residuals(spark, data_dir), ["model"], "residual", bins
    ).withColumnRenamed("n", "n_customers")


def prediction_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = SEED
) -> DataFrame:
    """Draw a deterministic sample of customers per model for a scatter plot of predicted against actual revenue."""
    sort_keys = [shuffle_key("cust_id", seed, "scatter"), "cust_id"]
    return top_k(
        load_alignment(spark, data_dir).pairs, ["model"], sort_keys, size
    ).select(
        "model",
        "cust_id",
        log_amount(F.col("y")).alias("log_actual"),
        F.log1p("p").alias("log_predicted"),
    )


def _compute_segment_confusion(alignment: LabelAlignment) -> DataFrame:
    segment_cols = {
        "actual": revenue_segment(F.col("y")),
        "predicted": revenue_segment(F.col("p")),
    }
    return confusion_counts(alignment.pairs.withColumns(segment_cols), ["model"])


def segment_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per model by actual and predicted revenue segment, including empty combinations."""
    alignment = load_alignment(spark, data_dir)
    cells = _explode_bins(
        _explode_bins(alignment.models, "actual", REVENUE_SEGMENTS),
        "predicted",
        REVENUE_SEGMENTS,
    )
    counts = _compute_segment_confusion(alignment).withColumnRenamed("n", "n_customers")
    return cells.join(counts, cells.columns, "left").fillna(0)


def segment_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and revenue segment, along with their averages."""
    return classification_report(
        _compute_segment_confusion(load_alignment(spark, data_dir)),
        ["model"],
        "segment",
    )
