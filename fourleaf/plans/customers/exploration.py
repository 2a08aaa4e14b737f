"""Exploratory analysis of labelled customers' features, producing the data for standard plots.

Every job can read precomputed features from `features_dir`, the `out_dir` of an earlier `customer_feature_table` run.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fourleaf.functions.numeric import log_amount, safe_corr, right_closed_bin
from fourleaf.operators.batches import to_matrix
from fourleaf.operators.correlation import correlation_matrix
from fourleaf.operators.neighbor_map import fit_tsne, interpolate_position
from fourleaf.operators.ordering import top_k
from fourleaf.operators.pca import PrincipalComponents, fit_pca
from fourleaf.operators.profiling import (
    NEAR_ZERO,
    histogram,
    unpivot_columns,
    numeric_summary,
    estimate_quantiles,
)
from fourleaf.operators.quantiles import box_plot_stats
from fourleaf.operators.splits import SEED, shuffle_key
from fourleaf.plans.customers import LABEL_COLUMN
from fourleaf.plans.customers.feature_catalog import FEATURE_NAMES
from fourleaf.plans.customers.features import load_train_features
from fourleaf.sources.csv_files import write_csv, write_report
from fourleaf.sources.tables import create_small_table
from fourleaf.workspace import materialize, generate_folder_path

# Revenue segments as (inclusive upper bound, name).
REVENUE_SEGMENTS = (
    (0, "Zero"),
    (50, "Low"),
    (150, "Medium"),
    (500, "High"),
    (float("inf"), "Very high"),
)

# Features shown in each type of plot.
HISTOGRAM_FEATURES = (
    "total_spent",
    "n_orders",
    "recency_days",
    "orders_per_day",
    "avg_order_value",
    "revenue_last_90d",
)
OUTLIER_FEATURES = ("total_spent", "avg_order_value", "revenue_last_90d", "n_orders")
SCATTER_FEATURES = ("recency_days", "total_spent", "orders_per_day", "return_rate")
MAP_FEATURES = (
    "n_orders",
    "recency_days",
    "total_spent",
    "customer_lifetime_days",
    "unique_months",
    "favorite_brand_freq",
    "revenue_std",
    "recency_tenure_ratio",
)

# Sorted so that ties for a component's largest loading are broken alphabetically.
_PCA_FEATURES = sorted(FEATURE_NAMES)


def revenue_segment(revenue: Column) -> Column:
    """Return the segment name for a revenue value."""
    return right_closed_bin(revenue, REVENUE_SEGMENTS)


def compute_label_correlations(
    train: DataFrame, features: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Compute each feature's Pearson correlation with the label, or null if either is constant."""
    unpivoted = unpivot_columns(train, features, keep=[LABEL_COLUMN], name="feature")
    return unpivoted.groupBy("feature").agg(
        safe_corr("value", LABEL_COLUMN).alias("correlation")
    )


def feature_summary(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Summarise every feature and the label: central tendency, spread, exact quartiles, skewness and share of zeros."""
    return numeric_summary(
        load_train_features(spark, data_dir, features_dir).drop("cust_id")
    )


def feature_quantile_estimates(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Compute approximate quartiles of every feature and the label, for when a full sort is too expensive."""
    return estimate_quantiles(
        load_train_features(spark, data_dir, features_dir),
        [*FEATURE_NAMES, LABEL_COLUMN],
    )


def feature_label_correlation(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Rank all features by their Pearson correlation with future revenue."""
    sort_keys = [F.round("correlation", 9).desc_nulls_last(), "feature"]
    return top_k(
        compute_label_correlations(load_train_features(spark, data_dir, features_dir)),
        [],
        sort_keys,
        len(FEATURE_NAMES),
    )


def top_feature_correlation_matrix(
    spark: SparkSession, data_dir: str, k: int = 14, features_dir: str | None = None
) -> DataFrame:
    """Compute the correlation matrix of the label and the `k` features most correlated with it."""
    train = load_train_features(spark, data_dir, features_dir)
    top_features = (
        compute_label_correlations(train)
        .dropna()
        .orderBy(F.round(F.abs("correlation"), 9).desc(), "feature")
        .take(k)
    )
    columns = [LABEL_COLUMN, *(row.feature for row in top_features)]
    matrix = correlation_matrix(train, F.array(*columns), columns).dropna()
    return matrix.selectExpr("a AS variable_a", "b AS variable_b", "correlation")


def feature_histograms(
    spark: SparkSession, data_dir: str, bins: int = 50, features_dir: str | None = None
) -> DataFrame:
    """Compute histograms of the label, its logarithm and six key features, with and without zeros."""
    train = load_train_features(spark, data_dir, features_dir).withColumn(
        "log_revenue", log_amount(F.col(LABEL_COLUMN))
    )
    unpivoted = unpivot_columns(
        train, [*HISTOGRAM_FEATURES, LABEL_COLUMN, "log_revenue"]
    )
    exploded = unpivoted.withColumn(
        "with_zeros", F.expr("explode(IF(value = 0, array(true), array(true, false)))")
    )
    return histogram(
        exploded, ["variable", "with_zeros"], "value", bins
    ).withColumnRenamed("n", "n_customers")


def feature_outliers(
    spark: SparkSession, data_dir: str, features_dir: str | None = None
) -> DataFrame:
    """Compute box-plot statistics and outlier counts for the main spending features."""
    unpivoted = unpivot_columns(
        load_train_features(spark, data_dir, features_dir),
        OUTLIER_FEATURES,
        name="feature",
    )
    return box_plot_stats(unpivoted, ["feature"], "value", tolerance=NEAR_ZERO)


def feature_scatter_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 1000,
    seed: int = SEED,
    features_dir: str | None = None,
) -> DataFrame:
    """Return a reproducible sample of customers for scatter plots of key features against future revenue."""
    sort_keys = [shuffle_key("cust_id", seed, "scatter"), "cust_id"]
    sample = (
        load_train_features(spark, data_dir, features_dir)
        .orderBy(*sort_keys)
        .limit(size)
    )
    return unpivot_columns(
        sample, SCATTER_FEATURES, keep=["cust_id", LABEL_COLUMN], name="feature"
    )


def _behaviour_vector() -> Column:
    return F.array(*_PCA_FEATURES)


def _fit_behaviour_pca(train: DataFrame, n_components: int) -> PrincipalComponents:
    return fit_pca(
        train, _behaviour_vector(), len(_PCA_FEATURES), n_components, standardize=True
    )


def customer_pca_loadings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_components: int = 10,
    features_dir: str | None = None,
) -> DataFrame:
    """Compute each feature's loading on the principal components of customer behaviour. Writes `loadings`."""
    pca = _fit_behaviour_pca(
        load_train_features(spark, data_dir, features_dir), n_components
    )
    rows = (
        (component, feature, loading, explained_share)
        for component, (axis, explained_share) in enumerate(
            zip(pca.axes, pca.explained_share), 1
        )
        for feature, loading in zip(_PCA_FEATURES, axis)
    )
    loadings = create_small_table(
        spark,
        rows,
        "component int, feature string, loading double, explained_share double",
    )
    write_report(
        loadings,
        f"{out_dir or generate_folder_path(spark, 'pca')}/loadings",
        "component",
        F.abs("loading").desc(),
    )
    return loadings


def customer_pca_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features_dir: str | None = None,
) -> DataFrame:
    """Project labelled customers onto two principal components and add their revenue segment. Writes `customers`."""
    train = load_train_features(spark, data_dir, features_dir)
    pca = _fit_behaviour_pca(train, 2)
    revenue = F.col(LABEL_COLUMN)
    projected = materialize(
        train.select(
            "cust_id",
            pca.score(_behaviour_vector(), 0).alias("pc1"),
            pca.score(_behaviour_vector(), 1).alias("pc2"),
            revenue.alias("revenue"),
            F.when(revenue > -1, revenue_segment(revenue)).alias("segment"),
        )
    )
    write_csv(projected, f"{out_dir or generate_folder_path(spark, 'pca')}/customers")
    return projected


def customer_tsne_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_components: int = 30,
    perplexity: float = 40,
    n_landmarks: int = 2000,
    features_dir: str | None = None,
) -> DataFrame:
    """Embed labelled customers in two dimensions with t-SNE and add their revenue segment. Writes `customers`.

    t-SNE is fitted on at most `n_landmarks` random customers, and all positions are interpolated from those.
    """
    train = load_train_features(spark, data_dir, features_dir)
    revenue = F.col(LABEL_COLUMN)
    pca_scores = _fit_behaviour_pca(train, n_components).scores(_behaviour_vector())
    plot_columns = (
        revenue.alias("revenue"),
        F.when(revenue > -1, revenue_segment(revenue)).alias("segment"),
        *MAP_FEATURES,
    )
    points = materialize(
        train.select("cust_id", pca_scores.alias("point"), *plot_columns)
    )
    sample = (
        points.orderBy(shuffle_key("cust_id", SEED, "landmarks"))
        .limit(n_landmarks)
        .toArrow()["point"]
    )
    landmarks = to_matrix(sample) if len(sample) else np.zeros((1, n_components))
    position = interpolate_position(
        F.col("point"), landmarks, fit_tsne(landmarks, perplexity)
    )
    embedded = materialize(
        points.select(
            "cust_id",
            position[0].alias("tsne1"),
            position[1].alias("tsne2"),
            *points.columns[2:],
        )
    )
    write_csv(embedded, f"{out_dir or generate_folder_path(spark, 'tsne')}/customers")
    return embedded
