"""Tests for customer cleaning, features, folds and exploration not covered by the reference SQL statements."""

from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from fourleaf.plans.customers import LABEL_COLUMN, exploration, features
from fourleaf.plans.customers.cleaning import (
    RarityThresholds,
    clean_purchase_lines,
    split_train_score,
)
from fourleaf.plans.customers.feature_catalog import BEHAVIOUR_FEATURES, FEATURE_NAMES
from fourleaf.plans.customers.history import purchase_histories
from fourleaf.plans.customers.profiles import purchase_distinct_estimates
from fourleaf.sources.tables import load_table
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    principal_axes,
    read_report,
    run_statement,
    write_tables,
)


def line(cust_id, day, **overrides):
    defaults = {
        "order_id": day,
        "cust_id": cust_id,
        "prod_id": 1,
        "order_date": date(2017, 1, day),
        "prod_size": "38",
    }
    return defaults | overrides


def inputs(spark, input_dir):
    return load_table(spark, input_dir, "purchase_lines"), load_table(
        spark, input_dir, "customer_targets"
    )


@pytest.fixture(scope="module")
def train(data_dir):
    return (
        pd.DataFrame(run_statement(data_dir, "customer_feature_table"))
        .query("side == 'train'")
        .set_index("cust_id")
    )


def test_deduplicates_lines_after_normalization(spark, tmp_path):
    lines = [
        line(1, 1, prod_brand="Big", prod_clasp="Zipper and velcro"),
        line(
            1,
            1,
            prod_brand=" BIG ",
            prod_clasp="buckle, zipper",
            prod_size=" 38.0",
            returned_to_shop_id="none",
        ),
        line(2, 1, prod_brand="Big", prod_clasp="laces", prod_size="XS"),
        line(3, 1, prod_brand="Tiny", prod_clasp="laces", prod_heel=""),
    ]
    input_dir = write_tables(
        tmp_path,
        purchase_lines=lines,
        customer_targets=[{"cust_id": 1, LABEL_COLUMN: 0.0}],
    )
    cleaned_df = clean_purchase_lines(
        spark,
        input_dir,
        f"{tmp_path}/out",
        RarityThresholds(min_token_rows=2, min_brand_rows=3),
    )
    train_rows, score_rows = (
        split_df.select("prod_brand", "prod_clasp", "prod_heel").collect()
        for split_df in split_train_score(cleaned_df)
    )
    assert train_rows == [("big", ["other", "zipper"], "no heel")]
    assert score_rows == [("other_brand", ["laces"], "")]
    report = read_report(tmp_path / "out/report").set_index("measure").n
    assert (report["repeated rows removed"], report["nulls left in pack_date"]) == (
        1,
        2,
    )


def test_features_match_sql_for_skewed_customers(cluster, odd_dir):
    histories_df = purchase_histories(*inputs(cluster, odd_dir), max_lines_per_task=3)
    actual_df = features.derive_features(histories_df, BEHAVIOUR_FEATURES)
    expected = [
        [row[name] for name in actual_df.columns]
        for row in run_statement(odd_dir, "customer_feature_table")
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_brand_encoding_matches_sql_above_max_listed_brands(spark, data_dir):
    favorites_df = features.purchase_histories(*inputs(spark, data_dir)).select(
        "cust_id", "side", "favorite_brand"
    )
    encoded_df = features.with_brand_encoding(favorites_df, max_listed_brands=1)
    assert_matches_statement(encoded_df, data_dir, "favorite_brand_encoding")


def test_features_respect_as_of_date(spark, tmp_path):
    lines = [
        line(1, 1, sale_revenue=-1.0),
        line(1, 5, prod_size="40"),
        line(1, 20, sale_revenue=99.0),
        line(2, 25),
    ]
    input_dir = write_tables(tmp_path, purchase_lines=lines, customer_targets=[])
    (row,) = features.build_features(
        *inputs(spark, input_dir), RarityThresholds(), date(2017, 1, 10)
    ).collect()
    assert (row.side, row.recency_days, row.size_velocity, row.last_order_value) == (
        "score",
        5,
        0.4,
        -1,
    )
    assert (row.recent_revenue_ratio, row.revenue_std) == (0, 0)
    assert (row.favorite_brand_encoded, row.favorite_brand_freq) == (-1, 0)


def test_feature_table_is_written_with_descriptions(spark, data_dir, tmp_path):
    features_df = features.customer_feature_table(spark, data_dir, str(tmp_path))
    assert len(FEATURE_NAMES) == 55 and all(
        features_df.schema[name].metadata["comment"] for name in FEATURE_NAMES
    )
    split_columns = [
        spark.read.parquet(f"{tmp_path}/features/side={split}").columns
        for split in ("train", "score")
    ]
    assert (
        split_columns[0]
        == split_columns[1]
        == ["cust_id", LABEL_COLUMN, *FEATURE_NAMES]
    )
    assert set(read_report(tmp_path / "descriptions").feature) == set(FEATURE_NAMES)
    summary_df = exploration.feature_summary(
        spark, "no raw tables here", features_dir=str(tmp_path)
    )
    assert_matches_statement(summary_df, data_dir, "feature_summary")


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_profiles = {
        row["column_name"]: row
        for row in run_statement(data_dir, "purchase_column_profile")
    }
    estimates = purchase_distinct_estimates(spark, data_dir).collect()
    assert len(estimates) == len(exact_profiles)
    for name, null_count, estimate in estimates:
        assert null_count == exact_profiles[name]["n_null"]
        assert estimate == pytest.approx(
            exact_profiles[name]["n_distinct"], rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir, train):
    estimates = exploration.feature_quantile_estimates(spark, data_dir).collect()
    assert len(estimates) == 56 * 3
    for column, percentile, estimate in estimates:
        values = sorted(train[column].astype(float).round(9))
        tolerance = 0.001 * len(train) + 1
        min_rank = bisect_left(values, estimate - 2e-9) + 1
        max_rank = bisect_right(values, estimate + 2e-9)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(values) * percentile / 100
            <= max_rank + tolerance
        )


def test_pca_matches_dense_svd(spark, data_dir, train, tmp_path):
    values = train[sorted(FEATURE_NAMES)].astype(float)
    standardized = ((values - values.mean()) / values.std(ddof=0)).fillna(0)
    axes, variance_ratios = principal_axes(standardized.to_numpy(), 10)

    loadings = exploration.customer_pca_loadings(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    assert np.allclose(
        loadings.pivot(index="component", columns="feature", values="loading"),
        axes,
        atol=1e-7,
    )
    assert np.allclose(
        loadings.groupby("component").explained_share.first(), variance_ratios
    )
    projected = exploration.customer_pca_segments(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    projected = projected.set_index("cust_id").loc[train.index]
    assert np.allclose(projected[["pc1", "pc2"]], standardized @ axes[:2].T, atol=1e-7)
    segments = pd.cut(
        train[LABEL_COLUMN],
        [-1, 0, 50, 150, 500, np.inf],
        labels=["Zero", "Low", "Medium", "High", "Very high"],
    )
    assert projected.segment.tolist() == segments.tolist()
    assert (
        len(read_report(tmp_path / "loadings")),
        len(read_report(tmp_path / "customers")),
    ) == (550, len(train))


def test_scatter_sample_matches_feature_values(spark, data_dir, train):
    sample = exploration.feature_scatter_sample(spark, data_dir, size=50).collect()
    assert len({row.cust_id for row in sample}) == 50 and len(sample) == 200
    assert all(
        row.value == pytest.approx(train.at[row.cust_id, row.feature]) for row in sample
    )


def test_tsne_preserves_nearest_neighbors(spark, data_dir, train, tmp_path):
    values = train[sorted(FEATURE_NAMES)].astype(float)
    standardized = ((values - values.mean()) / values.std(ddof=0)).fillna(0).to_numpy()
    embedding = (
        exploration.customer_tsne_map(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("cust_id")
        .loc[train.index]
    )

    def compute_knn_mask(points, k):
        distances = (
            (points**2).sum(axis=1)
            - 2 * points @ points.T
            + np.diag(np.full(len(points), np.inf))
        )
        return distances.argsort(kind="stable").argsort() < k

    true_neighbors = compute_knn_mask(
        standardized @ principal_axes(standardized, 30)[0].T, -(-len(train) // 50)
    )
    assert (
        true_neighbors[
            compute_knn_mask(embedding[["tsne1", "tsne2"]].to_numpy(), 10)
        ].mean()
        > 0.7
    )
    assert len(read_report(tmp_path / "customers")) == len(train) and np.allclose(
        embedding.total_spent, train.total_spent
    )


def test_deduplication_and_label_join_share_one_shuffle(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    lines = [line(cust_id, day) for cust_id in range(40) for day in (1, 1, 2)]
    targets = [
        {"cust_id": cust_id, LABEL_COLUMN: 1.0 * cust_id} for cust_id in range(10, 3000)
    ]
    input_dir = write_tables(tmp_path, purchase_lines=lines, customer_targets=targets)
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_plan(writer, path):
        plans[path.rpartition("/")[2]] = (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    assert_matches_statement(
        clean_purchase_lines(session, input_dir), input_dir, "clean_purchase_lines"
    )
    final_stage_plan = plans["lines"].partition("Exchange")[0]
    assert "Join" in final_stage_plan and "partial_count" in final_stage_plan


def test_cleans_and_labels_skewed_customer(spark, tmp_path):
    lines = [line(cust_id, day) for cust_id in range(40) for day in (1, 1, 2)] + [
        line(7, 3),
        line(7, 4),
    ] * 40
    targets = [
        {"cust_id": cust_id, LABEL_COLUMN: 1.0 * cust_id} for cust_id in range(30)
    ]
    input_dir = write_tables(tmp_path, purchase_lines=lines, customer_targets=targets)
    assert_matches_statement(
        clean_purchase_lines(spark, input_dir, f"{tmp_path}/out"),
        input_dir,
        "clean_purchase_lines",
    )
    assert (
        read_report(tmp_path / "out/report")
        .set_index("measure")
        .n["repeated rows removed"]
        == 40 + 78
    )
