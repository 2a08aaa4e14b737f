"""Corrections that are fitted per model on its out-of-fold (OOF) scores and applied to both splits.

Each correction takes a DataFrame of scores, reads `input_col` and adds `output_col`, so corrections can be
chained. All models are processed together. Rates are represented as a `numerator` and a `denominator`,
because the number of customers to zero must not depend on floating-point rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fourleaf.functions.numeric import prorate_half_even
from fourleaf.operators.joins import lookup_join
from fourleaf.operators.ordering import with_row_number
from fourleaf.operators.quantiles import evenly_spaced_quantiles, weighted_median
from fourleaf.plans.predictions.alignment import IS_OOF
from fourleaf.plans.predictions.rules import RecencyRule, recency_trials
from fourleaf.workspace import materialize, run_concurrently

MAX_KNOTS = 1000


def join_fitted_params(
    scores: DataFrame, fitted_params: DataFrame, how: str = "inner"
) -> DataFrame:
    """Materialize the per-model parameters and join them to the scores."""
    return lookup_join(scores, materialize(fitted_params), "model", how)


def count_labels(scores: DataFrame) -> DataFrame:
    """Count the OOF scores (`n_oof`) and zero labels (`n_zero`) of each model that has OOF scores."""
    return (
        scores.filter(IS_OOF)
        .groupBy("model")
        .agg(F.expr("count(*) AS n_oof"), F.expr("count_if(y = 0) AS n_zero"))
    )


def add_candidate_zero_rates(
    label_counts: DataFrame, points: int, reach: int, lowest: int, highest: int
) -> DataFrame:
    """Add `points` evenly spaced rates within `reach` of the label zero rate. All bounds are in percent."""
    start = f"greatest({lowest} * n_oof, 100 * n_zero - {reach} * n_oof)"
    end = f"least({highest} * n_oof, 100 * n_zero + {reach} * n_oof)"
    return label_counts.withColumn(
        "step", F.expr(f"explode(sequence(0, {points - 1}))")
    ).selectExpr(
        "*",
        f"{start} * ({points - 1} - step) + {end} * step AS numerator",
        f"{100 * (points - 1)} * n_oof AS denominator",
    )


def add_score_positions(scores: DataFrame, input_col: str) -> DataFrame:
    """Add each score's row number (`position`) and the row count (`group_size`) within its model and split."""
    return with_row_number(scores, ["model", "split"], [input_col, "cust_id"])


def _zero_lowest(ranked: DataFrame, input_col: str, output_col: str) -> DataFrame:
    n_zeroed = prorate_half_even(
        F.col("group_size"), F.col("numerator"), F.col("denominator")
    )
    corrected_score = F.when(F.col("position") <= n_zeroed, 0.0).otherwise(
        F.col(input_col)
    )
    result = ranked.withColumns(
        {"rate": F.expr("numerator / denominator"), output_col: corrected_score}
    )
    return result.drop("position", "group_size", "numerator", "denominator")


def zero_at_rate(
    scores: DataFrame, input_col: str, output_col: str, numerator: int, denominator: int
) -> DataFrame:
    """Set a fixed fraction of the scores to zero, lowest first."""
    rate_cols = {
        "numerator": F.lit(numerator).cast("long"),
        "denominator": F.lit(denominator).cast("long"),
    }
    return _zero_lowest(
        add_score_positions(scores, input_col).withColumns(rate_cols),
        input_col,
        output_col,
    )


def zero_at_label_rate(scores: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Set the lowest scores to zero, using the fraction of zero labels as the `rate`."""
    rates = count_labels(scores).selectExpr(
        "model", "n_zero AS numerator", "n_oof AS denominator"
    )
    return _zero_lowest(
        join_fitted_params(add_score_positions(scores, input_col), rates),
        input_col,
        output_col,
    )


def evaluate_zero_rates(
    scores: DataFrame, input_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the ranked scores, and each model's `mae` at 11 candidate zero rates with the `best` one flagged."""
    rates = add_candidate_zero_rates(
        count_labels(scores), points=11, reach=15, lowest=0, highest=95
    )
    rates = rates.withColumn(
        "n_zeroed",
        prorate_half_even(F.col("n_oof"), F.col("numerator"), F.col("denominator")),
    )
    ranked, rates = run_concurrently(
        scores.sparkSession,
        lambda: add_score_positions(scores, input_col),
        lambda: materialize(rates),
    )
    trials = (
        lookup_join(ranked.filter(IS_OOF), rates, "model")
        .groupBy("model", "step", "numerator", "denominator", "n_zeroed")
        .agg(F.expr(f"avg(abs(y - IF(position <= n_zeroed, 0, {input_col}))) AS mae"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY model ORDER BY round(mae, 9), step) = 1 AS best",
        )
    )
    return ranked, trials


def zero_at_best_rate(scores: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Set the lowest scores to zero, using the best `rate` from `evaluate_zero_rates`."""
    ranked, trials = evaluate_zero_rates(scores, input_col)
    best_rates = trials.filter("best").select("model", "numerator", "denominator")
    return _zero_lowest(join_fitted_params(ranked, best_rates), input_col, output_col)


def scale_by_best_factor(
    scores: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Scale the scores by the `factor` that minimises absolute error, or by 1 if no OOF score is positive.

    Since |y - f * p| = p * |y / p - f|, the optimal factor is the median of y / p weighted by p.
    """
    positive_scores = scores.filter(f"{IS_OOF} AND {input_col} > 0")
    ratios = positive_scores.selectExpr(
        "model", input_col, f"greatest(y / {input_col}, 0) AS factor"
    )
    with_factor = join_fitted_params(
        scores.drop("factor"),
        weighted_median(ratios, ["model"], "factor", input_col),
        "left",
    )
    return with_factor.fillna({"factor": 1.0}).withColumn(
        output_col, F.expr(f"factor * {input_col}")
    )


def _add_knot_position(scores: DataFrame, value_col: str) -> DataFrame:
    """Add `place`, the value's zero-based interpolated index in the sorted `p_knots`. Tied knots use their midpoint."""
    # Binary search, unrolled to one projection per step. This stays within codegen, which never copies the knots.
    with_bounds = scores.selectExpr("*", "0 AS below", "0 AS reached")
    for stride in (1 << power for power in reversed(range(MAX_KNOTS.bit_length()))):
        with_bounds = with_bounds.selectExpr(
            "* EXCEPT (below, reached)",
            f"IF(get(p_knots, below + {stride - 1}) < {value_col}, below + {stride}, below) AS below",
            f"IF(get(p_knots, reached + {stride - 1}) <= {value_col}, reached + {stride}, reached) AS reached",
        )
    index_expr = f"""CASE WHEN below = 0 THEN 0
                     WHEN reached = size(p_knots) THEN reached - 1
                     WHEN reached > below THEN (below + reached - 1) / 2
                     ELSE below - 1 + ({value_col} - p_knots[below - 1]) / (p_knots[below] - p_knots[below - 1]) END"""
    return with_bounds.selectExpr(*scores.columns, f"{index_expr} AS place")


def map_to_label_quantiles(
    scores: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Quantile-map the scores to the label distribution, preserving their order, and add the quantile `level`.

    Models with fewer than two OOF scores are dropped.
    """
    values = scores.filter(IS_OOF).selectExpr(
        "model", f"stack(2, false, {input_col}, true, y) AS (is_label, value)"
    )
    knots = (
        evenly_spaced_quantiles(
            values,
            ["model", "is_label"],
            "value",
            F.expr(f"greatest(least(n, {MAX_KNOTS}) - 1, 1)"),
        )
        .filter("n >= 2")
        .groupBy("model")
        .agg(
            F.expr(
                "sort_array(collect_list(quantile) FILTER (WHERE NOT is_label)) AS p_knots"
            ),
            F.expr(
                "sort_array(collect_list(quantile) FILTER (WHERE is_label)) AS y_knots"
            ),
        )
    )
    left = "y_knots[int(place)]"
    right = "y_knots[int(ceil(place))]"
    return (
        _add_knot_position(join_fitted_params(scores, knots), input_col)
        .withColumns(
            {
                "level": F.expr("place / (size(y_knots) - 1)"),
                output_col: F.expr(
                    f"least({left} + ({right} - {left}) * (place - int(place)), {right})"
                ),
            }
        )
        .drop("p_knots", "y_knots", "place")
    )


def apply_tuned_recency_rule(
    scores: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Apply the recency rule with the parameters selected by `recency_trials`."""
    param_cols = RecencyRule._fields
    best_params = (
        recency_trials(scores, input_col).filter("chosen").select("model", *param_cols)
    )
    return (
        join_fitted_params(scores, best_params)
        .withColumn(output_col, F.expr(RecencyRule(*param_cols).then_floor(input_col)))
        .drop(*param_cols)
    )
