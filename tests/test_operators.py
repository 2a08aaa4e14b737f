"""Test the shared operators against NumPy and pandas, using groups that span multiple partitions."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fourleaf.operators import ordering, quantiles, splits
from fourleaf.operators.cooccurrence import count_shared_keys
from fourleaf.operators.correlation import correlation_matrix, spearman
from fourleaf.operators.joins import lookup_join, substring_join
from fourleaf.operators.pca import fit_pca
from fourleaf.operators.profiling import (
    profile_columns,
    estimate_distinct_counts,
    histogram,
    numeric_summary,
)
from fourleaf.operators.sizing import collect_at_most
from fourleaf.sources.tables import create_small_table
from tests.support import assert_same_rows, rank_correlation


@pytest.fixture(scope="module")
def values():
    """Return skewed data: a hot group of mostly tied values, a null group, a two-row group and a one-row group."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"group": ["hot"] * 300 + [None] * 40 + ["two"] * 2 + ["one"]})
    pdf["value"] = np.where(
        rng.random(len(pdf)) < 0.5, 0.0, rng.normal(5, 9, len(pdf)).round()
    )
    return pdf.assign(
        id=rng.permutation(len(pdf)), other=rng.integers(1, 9, len(pdf)).astype(float)
    )


@pytest.fixture(scope="module")
def table(cluster, values):
    return create_small_table(
        cluster,
        values.itertuples(index=False),
        "group string, value double, id bigint, other double",
    )


def groups(values):
    return (
        (None if pd.isna(name) else name, rows)
        for name, rows in values.groupby("group", dropna=False)
    )


def test_row_numbers_continue_across_partitions(table, values):
    numbered_df = ordering.with_row_number(table, ["group"], [F.desc("value"), "id"])
    expected = [
        (row_id, position, len(rows))
        for _, rows in groups(values)
        for position, row_id in enumerate(
            rows.sort_values(["value", "id"], ascending=[False, True]).id, 1
        )
    ]
    assert_same_rows(
        numbered_df.select("id", "position", "group_size").collect(), expected
    )


def test_running_sums_continue_across_partitions(table, values):
    actual = (
        ordering.with_running_sum(table, ["group"], ["id"], "other")
        .orderBy("id")
        .toPandas()
    )
    by_group = values.sort_values("id").groupby("group", dropna=False).other
    assert actual.running.tolist() == by_group.cumsum().tolist()
    assert actual.total.tolist() == by_group.transform("sum").tolist()


def test_consecutive_repeats_are_counted_across_partitions(table, values):
    counts = ordering.count_consecutive_repeats(
        table, ["group"], ["id"], "value"
    ).collect()
    assert dict(counts) == {
        name: (rows.sort_values("id").value.diff() == 0).sum()
        for name, rows in groups(values)
    }


@pytest.mark.parametrize("steps", [1, 9, 999])
def test_quantiles_are_exact(table, values, steps):
    result_df = quantiles.evenly_spaced_quantiles(
        table, ["group"], "value", steps
    ).select("group", "step", "quantile")
    levels = np.linspace(0, 1, steps + 1)
    expected = [
        (name, *entry)
        for name, rows in groups(values)
        for entry in enumerate(np.quantile(rows.value, levels))
    ]
    assert_same_rows(result_df.collect(), expected)


def test_weighted_median_returns_lower_value_on_tie(cluster):
    df = create_small_table(
        cluster,
        [(float(value), 0.1) for value in range(1, 15)],
        "value double, weight double",
    )
    assert quantiles.weighted_median(df, [], "value", "weight").first().value == 7


def test_spearman_averages_tied_ranks(table, values):
    filled_df = table.fillna("none")
    expected = [
        (name or "none", rank_correlation(rows.value, rows.other))
        for name, rows in groups(values)
    ]
    assert_same_rows(
        spearman(filled_df, ["group"], "value", "other").collect(), expected
    )


def test_constant_column_has_null_correlation(table):
    rows = correlation_matrix(
        table, F.array("value", "other", F.lit(2.0)), ["value", "other", "two"]
    ).collect()
    matrix = {(row.a, row.b): row.correlation for row in rows}
    assert (
        len(matrix) == 9
        and matrix["value", "value"] == 1
        and matrix["value", "other"] == matrix["other", "value"]
    )
    assert matrix["two", "two"] is None and matrix["value", "two"] is None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(cluster, table, how):
    lookup_df = create_small_table(
        cluster,
        [("hot", 1), ("hot", 2), ("one", 3), (None, 4)],
        "group string, code int",
    )
    assert_same_rows(
        lookup_join(table, lookup_df, "group", how).collect(),
        table.join(lookup_df, "group", how).collect(),
    )


def test_salted_join_spreads_hot_key_across_partitions(cluster):
    skewed_df = cluster.range(6000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = lookup_join(
        skewed_df, cluster.range(6000).selectExpr("int(id) AS key"), "key"
    )
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    hot_key_counts = Counter(partition for key, partition in key_partitions if key == 0)
    assert (
        len(key_partitions) == 6000
        and len(hot_key_counts) > 1
        and max(hot_key_counts.values()) < 0.7 * 2000
    )


def test_substring_join_matches_terms_of_any_length(spark):
    texts = ["port a port", "s\nport", "𝒜po", "", None]
    terms = ["port", "port a", "t", "", "portal", "𝒜p", "s\np"]
    joined_df = substring_join(
        create_small_table(spark, zip(texts), "text string"),
        "text",
        create_small_table(spark, zip(terms), "term string"),
        "term",
    )
    assert_same_rows(
        joined_df.collect(),
        [(text, term) for text in texts[:-1] for term in terms if term in text],
    )


@pytest.mark.parametrize("at_least", [1, 2, 3])
def test_count_shared_keys_handles_high_fan_out_keys(spark, at_least):
    rng = np.random.default_rng(at_least)
    fan_outs = [12, 12, 12, *[2] * 40]
    left, right = (
        [
            (key, member)
            for key, fan_out in enumerate(fan_outs)
            for member in rng.permutation(20)[:fan_out]
        ]
        for _ in "lr"
    )
    pair_counts = Counter(
        (person, place)
        for left_key, person in left
        for right_key, place in right
        if left_key == right_key
    )
    input_dfs = create_small_table(
        spark, left, "key int, person int"
    ), create_small_table(spark, right, "key int, place int")
    counts_df = count_shared_keys(*input_dfs, "key", at_least, max_fan_out=5)
    assert_same_rows(
        counts_df.collect(),
        [(*pair, count) for pair, count in pair_counts.items() if count >= at_least],
    )


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="At most 3 models"):
        collect_at_most(spark.range(4), 3, "models")


@pytest.mark.parametrize("size", [1, 6, 11, 103])
def test_splits_have_exact_sizes(cluster, size):
    n_holdout = -(-size // 5)
    counts = Counter(
        row.subset
        for row in splits.with_80_10_10_split(cluster.range(size), "id").collect()
    )
    assert counts == Counter(
        train=size - n_holdout,
        validation=n_holdout // 2,
        test=n_holdout - n_holdout // 2,
    )


def test_folds_ignore_row_order_and_partitioning(spark, cluster):
    baseline = splits.with_folds(spark.range(500, numPartitions=1), "id", 5).collect()
    reordered = splits.with_folds(cluster.range(499, -1, -1, 7), "id", 5).collect()
    assert sorted(baseline) == sorted(reordered)
    assert sorted(baseline) != sorted(
        splits.with_folds(spark.range(500), "id", 5, seed=1).collect()
    )


def test_summaries_handle_constant_columns_and_small_samples(spark):
    df = create_small_table(
        spark,
        [(7, 1.0, "a"), (7, 3.0, "b"), (7, None, "c")],
        "constant int, short double, text string",
    )
    summary = {row.variable: row for row in numeric_summary(df).collect()}
    assert summary.keys() == {"constant", "short"}
    assert (summary["constant"].skew, summary["constant"].std) == (0, 0)
    assert (summary["short"].n, summary["short"].skew, summary["short"].q25) == (
        2,
        None,
        1.5,
    )
    bins = (
        histogram(df.withColumn("all", F.lit(0)), ["all"], "constant", bins=2)
        .drop("all")
        .collect()
    )
    assert_same_rows(bins, [(0, 6.5, 7.0, 0), (1, 7.0, 7.5, 3)])


def test_profiling_handles_empty_table(spark):
    empty_df = create_small_table(spark, [], "name string, amount double")
    assert_same_rows(
        profile_columns(empty_df).collect(),
        [("name", 0, 0, 0, []), ("amount", 0, 0, 0, None)],
    )
    assert_same_rows(
        estimate_distinct_counts(empty_df).collect(), [("name", 0, 0), ("amount", 0, 0)]
    )


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_pca_scores_are_zero_without_variance(spark, rows):
    points_df = create_small_table(spark, zip(rows), "point array<double>")
    pca = fit_pca(points_df, F.col("point"), 2, 2, standardize=True)
    assert [
        row[0] for row in points_df.select(pca.score(F.col("point"), 0)).collect()
    ] == [0] * len(rows)


def test_salted_join_handles_struct_keys_with_different_nullability(cluster):
    skewed_df = cluster.range(100).selectExpr(
        "named_struct('part', xxhash64(id < 90)) AS key"
    )
    lookup_df = cluster.range(1).selectExpr(
        "cast(struct(xxhash64(true)) AS struct<part: bigint>) AS key"
    )
    assert lookup_join(skewed_df, lookup_df, "key").count() == 90
