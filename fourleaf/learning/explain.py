"""Feature importance and Shapley values for model predictions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourleaf.learning.boosting.model import Tree
from fourleaf.learning.models import Model
from fourleaf.operators.batches import to_matrix
from fourleaf.operators.ordering import with_row_number
from fourleaf.operators.sizing import get_shuffle_partitions
from fourleaf.operators.splits import SEED, shuffle_key


def split_statistics(
    trees: Sequence[Tree], n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's fraction of the total split gain and its split count."""
    gains = np.zeros(n_features)
    counts = np.zeros(n_features, np.int64)
    for node in (node for tree in trees for node in tree if node.left >= 0):
        gains[node.feature] += node.gain * node.rows
        counts[node.feature] += 1
    return gains / (gains.sum() or 1.0), counts


def compute_permutation_importance(
    df: DataFrame,
    model: Model,
    id_column: str,
    feature_indices: Sequence[int],
    n_repeats: int,
    seed: int = SEED,
) -> DataFrame:
    """Return the `increase` in total absolute error from permuting a feature, per `feature` index and `repeat`.

    Each repeat draws a new random permutation, and each row takes its feature value from the row at
    the same position in that permutation. All features and repeats are scored in one pass. A
    (feature, repeat) pair that changes no values is omitted.
    """
    baseline_df = model.score(df.select(id_column, "y", "features"), "_before")
    replicated_df = baseline_df.withColumn(
        "repeat", F.expr(f"explode(sequence(0, {n_repeats}))")
    )
    sort_key = F.xxhash64(shuffle_key(id_column, seed, "permutation"), "repeat")
    numbered_df = with_row_number(replicated_df, ["repeat"], [sort_key, id_column])
    donors_df = numbered_df.filter("repeat > 0").selectExpr(
        "position", "repeat", "features AS donor"
    )
    swap_expr = "concat(slice(features, 1, feature), array(donor[feature]), slice(features, feature + 2, size(features)))"
    permuted_df = (
        numbered_df.filter("repeat = 0")
        .drop("repeat")
        .repartition(get_shuffle_partitions(df), "position")
        .join(donors_df, "position")
        .withColumn("feature", F.explode(F.lit(np.array(feature_indices, np.int32))))
        .filter("donor[feature] <> features[feature]")
        .selectExpr("feature", "repeat", "y", "_before", f"{swap_expr} AS features")
    )
    grouped = model.score(permuted_df, "_after").groupBy("feature", "repeat")
    return grouped.agg(F.expr("sum(abs(y - _after) - abs(y - _before)) AS increase"))


class _PathCondition(NamedTuple):
    """A decision path's bounds on one feature, and the fraction of training rows that pass those splits."""

    above: float = -np.inf
    up_to: float = np.inf
    share: float = 1.0


def _iter_leaf_paths(
    tree: Tree, node_id: int, path: dict[int, _PathCondition]
) -> Iterator[tuple[float, dict[int, _PathCondition]]]:
    node = tree[node_id]
    if node.left < 0:
        yield node.value, path
        return
    lower, upper, fraction = path.get(node.feature, _PathCondition())
    left = _PathCondition(
        lower, min(upper, node.threshold), fraction * tree[node.left].rows / node.rows
    )
    right = _PathCondition(
        max(lower, node.threshold), upper, fraction * tree[node.right].rows / node.rows
    )
    yield from _iter_leaf_paths(tree, node.left, path | {node.feature: left})
    yield from _iter_leaf_paths(tree, node.right, path | {node.feature: right})


def _leaf_shapley_table(value: float, fractions: np.ndarray) -> np.ndarray:
    """Compute a leaf's Shapley values, with one row per bitmask of satisfied conditions and one column per feature.

    The leaf's expected value is a product with one factor per feature, which changes from its fraction of
    training rows to 0 or 1 when the feature is observed. The Shapley values of such a product are integrals
    of its partial derivatives along the diagonal, and Gauss-Legendre quadrature is exact for those polynomials.
    """
    n_features = len(fractions)
    delta = (
        np.arange(1 << n_features)[:, None] >> np.arange(n_features) & 1
    ) - fractions
    points, weights = np.polynomial.legendre.leggauss(n_features // 2 + 1)
    factors = fractions + delta * (points[:, None, None] + 1) / 2
    return (
        value
        * delta
        * np.tensordot(
            weights / 2, factors.prod(axis=2, keepdims=True) / factors, axes=1
        )
    )


def _sum_leaf_contributions(
    tables: Sequence[tuple], features: np.ndarray
) -> np.ndarray:
    """Sum each row's Shapley values over all leaves. A leaf uses few features, so each is stored contiguously."""
    values = np.ascontiguousarray(features.T)
    total = np.zeros_like(values)
    for columns, lower, upper, shapley_table in tables:
        bitmask = np.zeros(len(features), np.intp)
        for bit, column in enumerate(columns):
            bitmask += (
                (values[column] > lower[bit]) & (values[column] <= upper[bit])
            ) << bit
        for column, contribution_by_bitmask in zip(columns, shapley_table):
            total[column] += contribution_by_bitmask.take(bitmask)
    return total.T


def shapley_values(trees: Sequence[Tree], features: Column) -> tuple[Column, float]:
    """Return an array column of exact per-feature Shapley values, and the base value (the expected sum of the trees).

    An unobserved feature follows both branches of a split, weighted by their training row counts.
    """
    leaves = [leaf for tree in trees for leaf in _iter_leaf_paths(tree, 0, {})]
    base_value = sum(
        value * np.prod([condition.share for condition in path.values()])
        for value, path in leaves
    )
    tables = []
    for value, path in leaves:
        if path:
            lower, upper, fractions = np.array(list(path.values())).T
            tables.append(
                (
                    list(path),
                    lower,
                    upper,
                    _leaf_shapley_table(value, fractions).T.copy(),
                )
            )

    @F.arrow_udf("array<double>")
    def contributions(feature_arrays: pa.Array) -> pa.Array:
        total = _sum_leaf_contributions(tables, to_matrix(feature_arrays))
        return pa.ListArray.from_arrays(
            np.arange(0, total.size + 1, total.shape[1]), total.ravel()
        )

    return contributions(features), float(base_value)
