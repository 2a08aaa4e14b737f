"""Pearson and Spearman correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourleaf.functions.numeric import safe_corr
from fourleaf.operators.joins import lookup_join
from fourleaf.operators.ordering import with_running_sum
from fourleaf.workspace import materialize

# The average rank of a value with `count` tied rows, minus the mean rank of the group.
_CENTRED_RANK_SQL = "(2 * running - count - total) / 2"


def correlation_matrix(
    df: DataFrame, array_col: Column, names: Sequence[str]
) -> DataFrame:
    """Compute pairwise Pearson correlations between the elements of an array column in a single pass.

    Returns one row (`a`, `b`, `n`, `correlation`) per ordered pair of `names`. The correlation is null
    if either element is constant.
    """
    exploded_df = df.select(array_col.alias("_values")).select(
        "_values", F.posexplode("_values").alias("i", "_value")
    )
    correlations = F.array(
        *(safe_corr("_value", F.get("_values", j)) for j in range(len(names)))
    )
    upper_triangle_df = (
        exploded_df.groupBy("i")
        .agg(F.count("*").alias("n"), correlations.cast("array<double>").alias("_row"))
        .select("i", "n", F.posexplode("_row").alias("j", "r"))
        .filter("i <= j")
        .withColumn("_names", F.lit(list(names)).cast("array<string>"))
    )
    return upper_triangle_df.selectExpr(
        "inline(array_distinct(array(struct(_names[i] AS a, _names[j] AS b), struct(_names[j] AS a, _names[i] AS b))))",
        "n",
        "IF(i = j, signum(r), r) AS correlation",
    )


def with_centred_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`, the tie-averaged rank of `value_col` within its group, centred on 0."""
    running_counts_df = with_running_sum(
        df.groupBy(*group_cols, value_col).count(), group_cols, [value_col], "count"
    )
    ranks_df = materialize(
        running_counts_df.select(
            *group_cols, value_col, F.expr(_CENTRED_RANK_SQL).alias(rank_col)
        )
    )
    return lookup_join(df, ranks_df, [*group_cols, value_col])


def spearman_with_rank(
    df: DataFrame, group_cols: Sequence[str], rank_col: str, value_col: str
) -> DataFrame:
    """Compute the per-group `spearman` correlation between `value_col` and a `rank_col` from `with_centred_rank`.

    Rows are aggregated to one per distinct value before sorting, so ties add no cost.
    Undefined correlations are returned as 0.
    """
    value_stats_df = df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("count"),
        F.sum(rank_col).alias("_sum"),
        F.sum(F.col(rank_col) ** 2).alias("_squares"),
    )
    ranked_df = with_running_sum(
        value_stats_df, group_cols, [value_col], "count"
    ).withColumn("_rank", F.expr(_CENTRED_RANK_SQL))
    correlation_sql = "try_divide(sum(_rank * _sum), sqrt(sum(count * _rank * _rank) * sum(_squares)))"
    return ranked_df.groupBy(*group_cols).agg(
        F.expr(f"coalesce({correlation_sql}, 0) AS spearman")
    )


def spearman(
    df: DataFrame, group_cols: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Compute the per-group `spearman` correlation using tie-averaged ranks, or 0 where it is undefined."""
    return spearman_with_rank(
        with_centred_rank(
            df.select(*group_cols, x_col, y_col), group_cols, x_col, "_x_rank"
        ),
        group_cols,
        "_x_rank",
        y_col,
    )
