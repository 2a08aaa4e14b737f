"""Reproducible random splits and folds with exact sizes.

Rows are ordered by a seeded hash of their id, so the result depends only on the ids and not on
row order or partitioning. Each kind of split adds its own salt to the hash, which keeps a
holdout independent of folds generated with the same seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourleaf.operators.ordering import with_row_number
from fourleaf.operators.quantiles import evenly_spaced_quantiles

SEED = 42


def shuffle_key(id_column: str, seed: int, salt: str) -> Column:
    """Return a pseudo-random sort key determined by the id, seed and salt."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), id_column)


def uniform_draw(id_column: str, seed: int, salt: str) -> Column:
    """Return `shuffle_key` mapped to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(shuffle_key(id_column, seed, salt), 11) / float(1 << 53)


def with_shuffled_position(
    df: DataFrame, id_column: str, seed: int, salt: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, a pseudo-random row number within each group, and `group_size`."""
    return with_row_number(df, by, [shuffle_key(id_column, seed, salt), id_column])


def _assign_split(
    shuffled: DataFrame, output_column: str, split_expr: str
) -> DataFrame:
    return shuffled.withColumn(output_column, F.expr(split_expr)).drop(
        "position", "group_size"
    )


def with_folds(
    df: DataFrame,
    id_column: str,
    n_folds: int,
    seed: int = SEED,
    stratum: str | None = None,
) -> DataFrame:
    """Add a zero-based `fold`. Fold sizes differ by at most 1, both overall and within each stratum."""
    sort_keys = [
        *([stratum] if stratum else []),
        shuffle_key(id_column, seed, "folds"),
        id_column,
    ]
    return _assign_split(
        with_row_number(df, [], sort_keys), "fold", f"int((position - 1) % {n_folds})"
    )


def with_holdout(
    df: DataFrame, id_column: str, one_in: int, seed: int = SEED
) -> DataFrame:
    """Add a `held_out` flag that is true for 1/`one_in` of the rows, rounded up."""
    shuffled = with_shuffled_position(df, id_column, seed, "holdout")
    return _assign_split(
        shuffled, "held_out", f"(position - 1) * {one_in} < group_size"
    )


def with_80_10_10_split(df: DataFrame, id_column: str, seed: int = SEED) -> DataFrame:
    """Add `subset`, splitting a 20% holdout (rounded up) evenly into 'test' (rounded up) and 'validation'."""
    split_expr = """CASE WHEN (position - 1) * 10 < group_size THEN 'test'
                   WHEN (position - 1) * 5 < group_size THEN 'validation' ELSE 'train' END"""
    return _assign_split(
        with_shuffled_position(df, id_column, seed, "holdout"), "subset", split_expr
    )


def with_70_15_15_split(
    df: DataFrame, id_column: str, stratum: str, seed: int = SEED
) -> DataFrame:
    """Add a stratified `subset`: 70% 'train', with the rest split evenly and any extra row assigned to 'test'."""
    n_train = "((7 * group_size + 5) DIV 10)"
    split_expr = f"""CASE WHEN position <= {n_train} THEN 'train'
                    WHEN position <= (group_size + {n_train}) DIV 2 THEN 'validation' ELSE 'test' END"""
    return _assign_split(
        with_shuffled_position(df, id_column, seed, "split", [stratum]),
        "subset",
        split_expr,
    )


def with_amount_stratum(df: DataFrame, amount_column: str, steps: int = 9) -> DataFrame:
    """Add `stratum` by quantile-binning a zero-inflated amount.

    The stratum is the number of distinct quantiles of the positive amounts that are at or below the
    row's amount, so all non-positive amounts fall in stratum 0.
    """
    amount = F.col(amount_column)
    # No amount lies between `lower` and `upper`, so comparing with `upper` avoids rounding error.
    edges = evenly_spaced_quantiles(
        df.filter(amount > 0), [], amount_column, steps
    ).selectExpr("upper", "IF(lower = upper, 0, fraction) AS fraction")
    indicators = (
        (amount >= edge.upper).cast("int")
        for edge in sorted(set(edges.take(steps + 1)))
    )
    return df.withColumn("stratum", sum(indicators, F.lit(0)))
