"""Principal component analysis (PCA) of an array column."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fourleaf.functions.vectors import constant, constant_vector, dot


@dataclass(frozen=True)
class PrincipalComponents:
    """A PCA model fitted on (vector - mean) * scale. The rows of `axes` are unit vectors, by descending variance."""

    mean: np.ndarray
    scale: np.ndarray
    axes: np.ndarray
    explained_share: np.ndarray

    def score(self, vector: Column, component: int) -> Column:
        """Project the vector onto one component, given by its 0-based index."""
        return dot(
            _centre_vector(vector, self.mean),
            constant_vector(self.axes[component] * self.scale),
        )

    def scores(self, vector: Column) -> Column:
        """Project the vector onto all components."""
        axes = constant((self.axes * self.scale).tolist(), "array<array<double>>")
        centred = F.array_repeat(_centre_vector(vector, self.mean), len(self.axes))
        return F.zip_with(centred, axes, dot)


def _centre_vector(vector: Column, mean: np.ndarray) -> Column:
    return F.zip_with(
        vector, constant_vector(mean), lambda value, feature_mean: value - feature_mean
    )


def fit_pca(
    df: DataFrame, vector: Column, dimensions: int, k: int, standardize: bool = False
) -> PrincipalComponents:
    """Fit the first `k` components, each signed so that its largest-magnitude loading is positive.

    With `standardize`, every feature is scaled to a population standard deviation of 1, and constant
    features become 0. Empty or zero-variance data falls back to the coordinate axes.
    """
    vectors = df.select(vector.cast("array<double>").alias("values"))
    scale = np.ones(dimensions)
    if vectors.isEmpty():
        return PrincipalComponents(
            np.zeros(dimensions), scale, np.eye(k, dimensions), np.zeros(k)
        )
    moments = Summarizer.metrics("count", "mean", "variance").summary(
        array_to_vector(F.col("values"))
    )
    count, mean, variance = vectors.select(moments).first()[0]
    mean = mean.toArray()
    std = np.sqrt(variance.toArray() * (count - 1) / count)
    if not std.any():
        return PrincipalComponents(mean, scale, np.eye(k, dimensions), np.zeros(k))
    if standardize:
        scale = np.divide(1.0, std, out=np.zeros(dimensions), where=std > 0)

    scaled = F.zip_with(
        _centre_vector(F.col("values"), mean),
        constant_vector(scale),
        lambda value, factor: value * factor,
    )
    model = PCA(k=k, inputCol="scaled").fit(
        vectors.select(array_to_vector(scaled).alias("scaled"))
    )
    axes = model.pc.toArray().T
    largest_loadings = axes[np.arange(k), np.abs(axes).round(10).argmax(axis=1)]
    return PrincipalComponents(
        mean,
        scale,
        axes * np.sign(largest_loadings)[:, None],
        model.explainedVariance.toArray(),
    )
