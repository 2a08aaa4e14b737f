"""Exact order statistics for groups too large to fit in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourleaf.operators.joins import lookup_join
from fourleaf.operators.ordering import with_running_sum
from fourleaf.workspace import materialize

WHISKER_IQR_MULTIPLIER = 1.5
_SUMMATION_TOLERANCE = 1e-12
_SKETCH_ACCURACY = 1000


def evenly_spaced_quantiles(
    df: DataFrame, by: Sequence[str], value: str, steps: int | Column
) -> DataFrame:
    """Compute the quantiles at levels 0, 1/steps, ..., 1 of each group's non-null values.

    `steps` may be an expression of `n`, the group's value count. Each row has its `step`,
    the linearly interpolated `quantile`, and the interpolation inputs: the adjacent values
    `lower` and `upper`, and the `fraction` of the distance between them.
    """
    value_counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by, F.col(value).alias("_value"))
        .count()
    )
    cumulative_counts = with_running_sum(
        value_counts, by, ["_value"], "count", total="n"
    ).withColumn("_steps", F.lit(steps))
    # Step k lies at position k * (n - 1) / steps and interpolates the values less than one position away.
    step_ranges = cumulative_counts.selectExpr(
        "*",
        "IF(running = count, 0, (running - count - 1) * _steps DIV (n - 1) + 1) AS _from",
        "IF(running = n, _steps, (running * _steps - 1) DIV (n - 1)) AS _to",
    )
    return (
        step_ranges.filter("_from <= _to")
        .withColumn("step", F.expr("explode(sequence(int(_from), int(_to)))"))
        .groupBy(*by, "n", "_steps", "step")
        .agg(F.expr("min(_value) AS lower"), F.expr("max(_value) AS upper"))
        .withColumn("fraction", F.expr("step * (n - 1) % _steps / _steps"))
        .withColumn("quantile", F.expr("lower + (upper - lower) * fraction"))
        .drop("_steps")
    )


def quartiles(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return one row per group with `n`, `q1`, `median` and `q3`."""
    quartile_steps = {"q1": 1, "median": 2, "q3": 3}
    quartile_aggs = (
        F.expr(f"max(IF(step = {step}, quantile, NULL)) AS {name}")
        for name, step in quartile_steps.items()
    )
    return (
        evenly_spaced_quantiles(df, by, value, 4).groupBy(*by, "n").agg(*quartile_aggs)
    )


def box_plot_stats(
    df: DataFrame, by: Sequence[str], value: str, tolerance: float = 0.0
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group. Values within `tolerance` of a fence are inliers."""
    fence_distance = (F.col("q3") - F.col("q1")) * WHISKER_IQR_MULTIPLIER
    is_low_outlier = F.col(value) < F.col("q1") - fence_distance - tolerance
    is_high_outlier = F.col(value) > F.col("q3") + fence_distance + tolerance
    inlier_value = F.when(~is_low_outlier & ~is_high_outlier, F.col(value))
    return (
        lookup_join(df.select(*by, value), materialize(quartiles(df, by, value)), by)
        .groupBy(*by, "n", "q1", "median", "q3")
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.count_if(is_low_outlier).alias("n_below"),
            F.count_if(is_high_outlier).alias("n_above"),
        )
    )


def weighted_median(
    df: DataFrame, by: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Return each group's smallest `value` whose cumulative weight is at least half of the total."""
    weights = df.groupBy(*by, value).agg(F.sum(weight).alias("_weight"))
    reaches_half_weight = F.col("running") * 2 >= F.col("total") * (
        1 - _SUMMATION_TOLERANCE
    )
    return (
        with_running_sum(weights, by, [value], "_weight")
        .filter(reaches_half_weight)
        .groupBy(*by)
        .agg(F.min(value).alias(value))
    )


def median_bounds(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    gap: Column | float = 0,
    **extra_aggs: Column,
) -> DataFrame:
    """Return the k-th smallest (`low`) and largest (`high`) of each group's `n` values, for k = ceil((n - gap) / 2).

    With no gap, their mean is the median. Both are exact, and null when k is below 1. `gap` may be an expression
    of the group keys, and `extra_aggs` are additional aggregates. A quantile sketch first narrows each large group
    to the few values around its median; all other values are clamped and counted rather than shuffled.
    """
    rank_margin = 3 / _SKETCH_ACCURACY
    approx_bounds = F.percentile_approx(
        value, [0.5 - rank_margin, 0.5 + rank_margin], _SKETCH_ACCURACY
    )
    group_stats = df.groupBy(*by).agg(
        F.count(value).alias("n"),
        approx_bounds.alias("_bounds"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    can_clamp = F.col("n") / _SKETCH_ACCURACY >= F.lit(gap) / 2 + 2
    bound_columns = {
        "_k": F.ceil((F.col("n") - gap) / 2),
        "_bounds": F.when(can_clamp, F.col("_bounds")),
    }
    group_stats = materialize(group_stats.withColumns(bound_columns))
    clamped_value = F.least(
        F.greatest(value, F.col("_bounds")[0]), F.col("_bounds")[1]
    ).alias("_value")
    joined_df = lookup_join(
        df.select(*by, value).dropna(),
        group_stats.select(*by, "_k", "_bounds").filter("_k > 0"),
        by,
    )
    cumulative_counts = with_running_sum(
        joined_df.groupBy(*by, "_k", clamped_value).count(), by, ["_value"], "count"
    )
    exact_bounds = cumulative_counts.groupBy(*by).agg(
        F.expr("min(IF(running >= _k, _value, NULL)) AS low"),
        F.expr("min(IF(running > total - _k, _value, NULL)) AS high"),
    )
    return group_stats.drop("_k", "_bounds").join(exact_bounds, list(by), "left")
